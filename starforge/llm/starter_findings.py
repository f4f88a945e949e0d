"""Synthetic labelled findings to bootstrap a secret model before any reviewed findings exist.

Random values in published credential formats, and non-secret values that resemble them, are
embedded in text from the user's own corpus. None of the values is a real credential. Reviewed
findings use the same schema, and can supplement or replace these.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from random import Random
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.char_network import CHARS_AFTER, CHARS_BEFORE
from starforge.llm.frames import bounded_sample

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"
_EXCERPT_CHARS = 200

# Token prefixes used by common services.
_TOKEN_PREFIXES = (
    "AIza ghp_ gho_ github_pat_ glpat- hf_ npm_ pypi- SG. sk- sk_live_ xoxb-".split()
)
# Config keys that hold secrets, and keys that do not.
_SECRET_NAMES = (
    "access_key api_key apikey auth auth_token client_secret credentials db_pass key passphrase"
    " passwd password private_key pwd secret secret_key signing_key token"
).split()
_NON_SECRET_NAMES = (
    "build checksum class commit digest etag file hash id image md5 name order path ref request_id"
    " revision sha256 trace uuid version"
).split()
# Placeholders for secrets in examples and templates.
_PLACEHOLDERS = (
    "changeme xxxxxxxxxxxxxxxxxxxx ******** undefined required optional REDACTED placeholder"
    " your_{name}_here YOUR_{NAME} ${{{NAME}}} ${NAME} {{{{{name}}}}} settings.{NAME} self.{name}"
    " process.env.{NAME} os.environ.get example-{name}"
).split()
_ASSIGNMENTS = (
    ("{} = ", ""),
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{}='", "'"),
    ('"{}": "', '",'),
    ("{} is ", ""),
)
# Vocabulary for generated identifiers, in addition to words from the corpus.
_CODE_WORDS = (
    "abstract account backup buffer builder cache config connection default download factory format"
    " get handler important index java journal library manager mapping max network object policy"
    " project query report request serializer service system table update user value view workflow"
).split()


def generate_synthetic_findings(
    docs: DataFrame, n_findings: int = 12_000, max_documents: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate findings, half of them secrets, from excerpts of at most ``max_documents`` texts."""
    excerpt_start = F.greatest(
        F.lit(1), ((F.length("text") - _EXCERPT_CHARS) / 2).cast("int")
    )
    excerpts = docs.select(
        "doc_id", F.substring("text", excerpt_start, _EXCERPT_CHARS).alias("excerpt")
    )
    sampled_rows = bounded_sample(excerpts, max_documents, "doc_id").collect()
    words = [
        word for row in sampled_rows for word in (row.excerpt or "").split()
    ] + _CODE_WORDS

    generator = _FindingGenerator(Random(seed), words)
    rows = [generator.finding(is_secret=i % 2 == 0) for i in range(n_findings)]
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows))


class _FindingGenerator:
    def __init__(self, rng: Random, words: Sequence[str]):
        self._random, self._words = rng, words
        self._plain_words = [
            word.lower() for word in words if word.isascii() and word.isalpha()
        ]

    def finding(self, is_secret: bool) -> dict:
        prefix, value, suffix = self._secret() if is_secret else self._harmless()
        before = self._prose() + self._random.choice("   \n") + prefix
        after = suffix + self._random.choice("   \n") + self._prose()
        return {
            "before": before.lstrip()[-CHARS_BEFORE:],
            "value": value,
            "after": after.rstrip()[:CHARS_AFTER],
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str, str]:
        """Generate a positive example, identifiable either by its format or only by its context."""
        choose, rand_str = self._random.choice, self._draw
        jwt = ".".join(
            prefix + rand_str(_URL_SAFE, 17, 43) for prefix in ("eyJ", "eyJ", "")
        )
        prefixed_token = choose(_TOKEN_PREFIXES) + rand_str(
            choose([_ALPHANUMERIC, _URL_SAFE]), 20, 48
        )
        generic_token = rand_str(choose([_ALPHANUMERIC, _BASE64]), 20, 64)
        key_id = choose(["AKIA", "ASIA"]) + rand_str(
            string.ascii_uppercase + string.digits, 16
        )
        token = choose([jwt, prefixed_token, prefixed_token, generic_token, key_id])
        word_password = (
            self._word().title()
            + rand_str(string.digits, 1, 4)
            + rand_str("!#$%*", 0, 2)
        )
        password = choose([word_password, rand_str(_ALPHANUMERIC + "!#$%*", 8, 20)])
        return choose(
            [
                ("", token, ""),
                ("", token, ""),
                self._assigned(_SECRET_NAMES, token),
                self._assigned(_SECRET_NAMES, password),
                self._assigned(_SECRET_NAMES, self._digest()),
                (
                    choose(
                        ["Authorization: Bearer ", "Bearer ", "Authorization: Basic "]
                    ),
                    token,
                    "",
                ),
                choose(
                    [
                        (
                            f"{choose(['https', 'mysql', 'redis'])}://{self._word()}:",
                            password,
                            "@",
                        ),
                        (
                            "-----BEGIN PRIVATE KEY-----\n",
                            rand_str(_BASE64, 64, 128),
                            "",
                        ),
                    ]
                ),
            ]
        )

    def _harmless(self) -> tuple[str, str, str]:
        """Generate a negative example: an identifier, a digest, a placeholder or a plain word."""
        choose, rand_str = self._random.choice, self._draw
        words = [self._word() for _ in range(self._random.randint(2, 5))]
        number = choose(["", rand_str(string.digits, 1, 4)])
        identifier = choose(
            [
                words[0] + "".join(word.title() for word in words[1:]) + number,
                "".join(word.title() for word in words) + number,
                choose("_-./").join([*words, number or "v2"]),
                "_".join([*words, number]).upper(),
                "/".join([*words, words[0].title()])
                + number
                + choose([".html", ".py", ".PNG"]),
                f"{words[0]}{number}.example"
                + choose([".com", ".org", f".com/{words[1]}"]),
                f"{words[0]}-{rand_str(string.digits, 1)}.{rand_str(string.digits, 1, 2)}.0-linux-x86_64",
                f"20{rand_str(string.digits, 6)}T{rand_str(string.digits, 6)}Z",
                choose(["DE", "FR", "INV-", "ISBN-"]) + rand_str(string.digits, 13, 20),
            ]
        )
        name = choose(_SECRET_NAMES)
        placeholder = choose(_PLACEHOLDERS).format(name=name, NAME=name.upper())
        return choose(
            [
                ("", identifier, ""),
                ("", identifier, ""),
                (choose([f"{words[0]}.{number}@", "https://", "("]), identifier, ""),
                ("", self._digest(), ""),
                self._assigned(_NON_SECRET_NAMES, choose([identifier, self._digest()])),
                self._assigned(_NON_SECRET_NAMES, self._digest()),
                self._assigned([name], placeholder),
                choose([self._assigned([name], words[0]), ("basic ", words[0], "")]),
            ]
        )

    def _assigned(self, names: Sequence[str], value: str) -> tuple[str, str, str]:
        name = self._random.choice(names)
        prefix, suffix = self._random.choice(_ASSIGNMENTS)
        return (
            prefix.format(self._random.choice([name, name, name.upper()])),
            value,
            suffix,
        )

    def _digest(self) -> str:
        digits = self._draw(_HEX, self._random.choice([16, 20, 32, 40, 64]))
        return self._random.choice(
            [digits, digits.upper(), str(UUID(self._draw(_HEX, 32)))]
        )

    def _draw(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        length = self._random.randint(min_length, max_length or min_length)
        return "".join(self._random.choices(alphabet, k=length))

    def _word(self) -> str:
        return self._random.choice(
            self._random.choice([self._plain_words, _CODE_WORDS])
        )

    def _prose(self) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(self._words[start : start + self._random.randrange(8)])
