"""Export jobs that produce training text. See `queries` for the reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from tenurescope.llm.chat import ChatTemplate, expand_conversations
from tenurescope.llm.contamination import drop_contaminated
from tenurescope.llm.minhash import MinHashConfig
from tenurescope.llm.near_duplicates import drop_near_duplicates
from tenurescope.llm.queries import read_table
from tenurescope.llm.substrings import remove_repeated_passages


def chat_examples(
    spark: SparkSession, folder: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return a formatted training example and loss mask for each assistant turn."""
    return expand_conversations(read_table(spark, folder, "conversations"), template)


def trimmed_documents(spark: SparkSession, folder: str, window: int = 50) -> DataFrame:
    """Remove `window`-word sequences seen in an earlier text, and report the removed spans."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), window)


def distinct_documents(
    spark: SparkSession, folder: str, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(read_table(spark, folder, "documents"), minhash)


def decontaminated_documents(
    spark: SparkSession, folder: str, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Return the documents with under `least_percent` of their words in benchmark n-grams."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return drop_contaminated(docs, benchmark, window, least_percent)
