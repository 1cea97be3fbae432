"""Helpers for building small test corpora. All texts are synthetic."""

import re
from base64 import b64encode
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as".split(),
    "de": "der die und in den von zu das mit sich des auf für ist".split(),
}
SYLLABLES = "ka lo mi ren tas vu del ori né sü pha zen qui bro".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "nul\x00byte and a literal ▁ mark",
    "naïve ÉCOLE 漢字かな 🙂🙂   a   b    c\u0085 d",
    "first\r\nsecond\r\n\r\nfirst\r\n",
    "x" * 5000,
    "it's we'll <|endoftext|> <s> 1234567 ...",
]

# The operators' internal and output column names, added to their input to test for name collisions.
CONFLICTING_COLUMNS = (
    "row kept score ids shard size offset block count word language n_words text_hash repeated_lines "
    "component_id digest bucket a b key label n_tokens tokenizer level edits item_id position"
).split()


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate text that mixes synthetic words with the common words of `lang`."""
    common_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    return " ".join(
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.4
            else generate_rare_word(rng)
        )
        for _ in range(n_words)
    )


def generate_rare_word(rng: Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def make_single_word_texts(n_bytes: int) -> list[str]:
    """Build texts of about `n_bytes` bytes that a tokenizer must treat as a single word."""
    noise = b64encode(Random(0).randbytes(n_bytes * 3 // 4)).decode()
    return [
        f"a{' ' * n_bytes}b",
        "\n" * n_bytes,
        "=" * n_bytes,
        noise,
        "中国的首都是哪里" * (n_bytes // 24),
    ]


def spark_hash(*values: int | str | None) -> int:
    """Compute Spark's `xxhash64` of integers and strings."""
    digest = 42
    for value in values:
        if value is not None:
            content = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little", signed=True)
            )
            digest = xxh64_intdigest(content, digest)
    return digest - (digest >> 63 << 64)


def splitmix64(state: int) -> int:
    """Return the next output of the SplitMix64 generator for `state`."""
    state = (state + 0x9E3779B97F4A7C15) % 2**64
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
    return state ^ state >> 31


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build a DataFrame of documents, numbered from 0 and in English unless overridden by `columns`."""
    texts = list(texts)
    count = len(texts)
    defaults = {
        "doc_id": range(count),
        "text": texts,
        "lang": ["en"] * count,
        "source": ["web"] * count,
    }
    types = {"doc_id": pa.int64()}
    arrays = {
        name: pa.array(values, types.get(name, pa.string()))
        for name, values in (defaults | columns).items()
    }
    return spark.createDataFrame(pa.table(arrays))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "'dotted' AS `odd.name`",
        *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
