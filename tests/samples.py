"""Synthetic raw file with one valid line and one line for each way the cleaner corrupts data."""

RAW_FILE = [
    'name;"rating";"genre";"year";"released";"score";"votes";'
    '"director";"writer";"star";"country";"budget";"gross";"company";"runtime",,',
    'Plain;"R";"Drama";1990;"May 4, 1990 (Canada)";7.5;1200;'
    '"Dir A";"Wri B";"Sta C";"Canada";500;"900.0";"Acme";101,',
    'Blanks;"";"Comedy";1991;"July 9, 1991 (France)";6.1;40;'
    '"Dir A";"";"Dir A";"France";0;"";"Acme";88,',
    'Yearly;"PG";"Drama";1992;"1992 (Japan)";8.0;77;'
    '"Dir D";"Wri E";"Sta F";"Japan";300;"450.0";"Kite";95,,',
    'Suffix;"G";"Family";1993;"March 2, 1993 (Peru)";5.5;10;'
    '"Dir D";"Wri B";"Sta C";"Peru";100;"50.0";"Kite, Inc.";70',
    'Stop, Go;"R";"Action";1994;"June 1, 1994 (Chile)";6.6;25;'
    '"Dir A";"Wri E";"Sta F";"Chile";200;"600.0";"Acme";110',
]
