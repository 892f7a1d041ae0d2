"""Small test corpora and helpers. All texts, addresses and malformed inputs are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  padded  Text\twith\r\nbreaks \n",
    "no\xa0break\u2003space\x1cseparators\x85stay inside words",
    "ÉCOLE École ǅ İstanbul ΟΔΟΣ e\u0301 \u0301x 漢字、かな。 😀👩\u200d🔬",
    "it's they'RE 12345 3.14 <|endoftext|> a\x00b",
    "### $$$ | 42",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate a reproducible sequence of random alphabetic words that differs by seed."""
    rng = random.Random(repr(seed))
    to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(to_letters) for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose((seed, index), 1) + "x"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return make_documents_from_rows(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)]
    )


def make_documents_from_rows(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names may collide with an operator's output or internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*output_columns, *PASSTHROUGH_COLUMNS)}
    )


PASSTHROUGH_COLUMNS = (
    "key count node rank a.b document _found _Found_key _group _place _place_slice _limits _words "
    "_template _quota _edited _label"
).split()


def preserves_passthrough_columns(result: DataFrame) -> bool:
    row = result.first().asDict()
    return all(row[name] == "mine" for name in PASSTHROUGH_COLUMNS)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def connected_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_repeated_positions(
    texts: Sequence[str | None], ngram_size: int
) -> list[set[int]]:
    """Return each text's word positions covered by n-grams that occur more than once overall."""
    ngrams_by_text = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(ngram_size)
        }
        for ngrams in ngrams_by_text
    ]
