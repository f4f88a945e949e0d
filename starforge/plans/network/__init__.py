"""Graph analytics jobs on the movie collaboration network."""
