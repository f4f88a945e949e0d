"""URL filtering by host and path rules, with a weighted term blocklist as the fallback.

An Aho-Corasick automaton finds all terms in a single pass over each URL. One strict term blocks the
URL; soft terms also have harmless uses, so they block only in combination. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import decode_strings, make_text_udf
from starforge.llm.frames import expand_struct

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TERMS_TYPE = pa.list_(pa.string())
_HITS_TYPE = pa.struct(
    [
        ("strict_terms", _TERMS_TYPE),
        ("soft_terms", _TERMS_TYPE),
        ("soft_weight", pa.float64()),
    ]
)
_SEPARATORS = str.maketrans("_+ ", "---")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path in one, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms used to block URLs.

    A URL is blocked by one ``strict`` term, or by two or more distinct ``soft`` terms with a total
    weight of at least ``soft_limit``. A hyphen also matches an underscore, a plus sign or a space.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_limit: float = 3


# A baseline blocklist covering pornography, gambling, drug sales, spam and tracking.
DEFAULT_BLOCKLIST = TermBlocklist(
    strict="camgirl cialis hentai porn porno pornhub sportsbook viagra warez xvideos xxx".split(),
    soft={
        **dict.fromkeys(
            "ads adult bet bets betting casino erotic escort gambling jackpot keygen nude payday"
            " pills poker roulette sex slots spam".split(),
            2,
        ),
        **dict.fromkeys(
            "bonus buy cams cash cheap click crack dating farm free girls hot loans pharmacy prize"
            " replica track tracker win x".split(),
            1,
        ),
    },
)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z only."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(_url_part(url, 1), letters.upper(), letters)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: TermBlocklist = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Add each ``url``'s ``verdict``, ``host``, ``path``, matching ``rule`` and matched terms.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches,
    ``vocabulary`` determines the verdict. Its matches are reported in ``strict_terms``,
    ``soft_terms`` and ``soft_weight``. Terms are matched against the full percent-decoded URL,
    count once each, and must not be adjacent to a letter.

    A URL without ``://`` has an empty host and path and matches no rule. Null and empty URLs are
    allowed. Rows are evaluated independently, so duplicates are preserved. There is no URL length
    limit. Empty input gives empty output, and other columns pass through unless an output column
    has the same name.
    """
    with_terms = expand_struct(pages, _find_terms("url", vocabulary))
    parsed = with_terms.withColumns(
        {"host": url_host("url"), "path": _url_part("url", 2)}
    )

    meets_soft_limit = (F.size("soft_terms") > 1) & (
        F.col("soft_weight") >= vocabulary.soft_limit
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_soft_limit, BLOCK
    ).otherwise(ALLOW)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = [F.when(_matches_rule(rule), rule.name) for rule in sorted_rules]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    no_rule = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(*rule_names, no_rule),
            "verdict": F.coalesce(*rule_verdicts, term_verdict),
        }
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _matches_rule(rule: Rule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)


def _find_terms(url: Column | str, vocabulary: TermBlocklist) -> Column:
    automaton = ahocorasick.Automaton()
    for term in (*vocabulary.strict, *vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()
    strict_terms = frozenset(vocabulary.strict)

    def match_terms(raw_url: str) -> tuple[list[str], list[str], float]:
        text = f"/{unquote(raw_url).lower().translate(_SEPARATORS)}/"
        matches = {
            term
            for end, term in (automaton.iter(text) if len(automaton) else ())
            if not (
                text[end - len(term)].isalpha() or text[end + 1 : end + 2].isalpha()
            )
        }
        soft_matches = sorted(matches - strict_terms)
        return (
            sorted(matches & strict_terms),
            soft_matches,
            sum(vocabulary.soft[term] for term in soft_matches),
        )

    return make_text_udf(
        lambda urls: pa.array(map(match_terms, decode_strings(urls)), _HITS_TYPE),
        _HITS_TYPE,
    )(url)
