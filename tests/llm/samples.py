"""Sample inputs for the text operators. All texts, pages and addresses in these tests are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row row_key size count digest kept copies start tie repeat prediction host verdict shard a.b".split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


class TextGenerator:
    """Generate random text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(
        self, seed: int = 0, alphabet: str = string.ascii_lowercase, n_words: int = 3000
    ):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(alphabet, k=self.random.randint(2, 9)))
            for _ in range(n_words)
        ]
        self._weights = [1 / rank for rank in range(2, n_words + 2)]

    def words(self, n: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=n)

    def text(self, n: int) -> str:
        return " ".join(self.words(n))

    def edited(self, text: str, n_edits: int) -> str:
        """Apply up to `n_edits` random word substitutions, insertions or deletions to the text."""
        words = text.split()
        for _ in range(n_edits):
            position = self.random.randrange(len(words) + 1)
            words[position : position + self.random.randint(0, 1)] = self.words(
                self.random.randint(0, 1)
            )
        return " ".join(words)
