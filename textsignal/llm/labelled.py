"""Size-limited sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from textsignal.llm.texts import null_to_empty
from textsignal.operators.frames import materialize_narrow
from textsignal.operators.ranking import top_n_per_group


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Materialize and return ``(doc_id, label, text)`` for up to ``max_documents`` labelled ids, sampled by hash.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped. Documents are
    deduplicated by id. Texts are not truncated.
    """
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col(label_col).isin(0, 1)
    )
    label_range_df = valid_labels_df.groupBy("doc_id").agg(
        F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("highest")
    )
    sampled_df = (
        label_range_df.filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts_df = docs_df.select("doc_id", null_to_empty(col("text")).alias("text"))
    joined_df = texts_df.join(broadcast(sampled_df.select("doc_id", "label")), "doc_id")
    deduplicated_df = top_n_per_group(joined_df, ["doc_id"], [xxhash64("text")], 1)
    return materialize_narrow(
        deduplicated_df.select("doc_id", "label", "text"), "labelled"
    )
