"""Builders for small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.campus import make_df

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo".split(),
    "bb": "sch ber ung ein lich ver über zwi pf ach keit ö".split(),
    "cc": "да не ко ла ми ро ст вы же по за ну".split(),
}

# Column names the operators use, added to inputs with unrelated values to test for name collisions.
CONFLICTING_COLUMNS = (
    "count words spans shard line line_no term position group component_id kept n_words "
    "n_removed content key range rule verdict host row score first other id a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "a\u00a0b\u2028c\x00d\x1ce",
    "İ ß ǅ \N{KELVIN SIGN} \N{GRINNING FACE}\N{GRINNING FACE} 漢字",
    "\n\nx\n\nx\r\nx\n",
]


def generate_words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    rng = random.Random(seed)
    syllable_counts = rng.choices((1, 2, 3, 4), k=num_words)
    return ["".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts]


def text(seed: int, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(seed, num_words, lang))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    texts: Mapping[int, str | None], langs: Mapping | None = None
) -> DataFrame:
    """Build a documents DataFrame from texts keyed by id, with conflicting columns added."""
    rows = [(doc_id, text, (langs or {}).get(doc_id)) for doc_id, text in texts.items()]
    return with_conflicting_columns(
        make_df("doc_id bigint, text string, lang string", rows)
    )


def numbered(*texts: str | None) -> dict[int, str | None]:
    """Assign the texts increasing ids that start negative and exceed the 32-bit range."""
    return {(index - 3) << 31: text for index, text in enumerate(texts)}
