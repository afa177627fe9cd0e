"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import archives

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for each synthetic language. The real language codes are only used as labels.
SYLLABLES = {
    "en": "th er in ou and wh ing ea ly st".split(),
    "de": "sch ung ä ei ber keit zu pf ö ach".split(),
    "fr": "é eau que oi ment aux è ier ç on".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    best blocks bucket copies count coverage declared depth directory document draw features file group host id keys key
    kept language level lines n_tokens node number offset parent parts passages position priority quality rank root row
    score shard signature size start stratum target template text_hash thread tier token weight window words
""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random words, some followed by a line break."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one whose name needs quoting."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        )
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples, with conflicting columns added."""
    return add_conflicting_columns(
        archives.create_dataframe(
            spark,
            DOCUMENTS_SCHEMA,
            [(*row, *("en", "web")[len(row) - 2 :]) for row in rows],
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
