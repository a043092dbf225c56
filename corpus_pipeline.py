"""Build training sequences from raw documents: filter by quality and toxicity, deduplicate, decontaminate, pack.

Every stage takes (spark, docs, sf_dir), where sf_dir contains the `labels` and `benchmark` tables. The filter stages
pass retained rows through unchanged, including extra columns of any name. All stages process the full text regardless
of length, and accept nulls in any column and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.decontamination import drop_contaminated
from wardcast.llm.packing import assemble_sequences, pack_pieces
from wardcast.llm.quality import drop_low_quality
from wardcast.llm.queries import SEQUENCE_TOKENS, tokenize_documents, load
from wardcast.llm.simhash import drop_near_duplicates
from wardcast.llm.toxicity import drop_toxic, fit_on_documents
from wardcast.session import make_work_path
from wardcast.sources.folder import Manifests, publish_new_version
from wardcast.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with much higher perplexity than those labelled high quality. Without such labels, keep all rows.

    Null text is treated as empty, a null language is a separate language, and duplicate rows get the same result.
    """
    return drop_low_quality(docs, load(spark, sf_dir, "labels").filter("quality = 1"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or higher on a toxicity classifier trained on the labelled documents.

    Null and empty texts are kept. All rows are kept if the labels do not distinguish toxic from non-toxic documents.
    """
    return drop_toxic(docs, fit_on_documents(docs, load(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster. Texts with no words form one cluster, as do duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item with up to 25% of its words edited. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence: its token `ids`, and the `doc_ids`, `starts` and `offsets` of its chunks.

    Token IDs are encoded as little-endian uint32. A null or empty text produces only the EOS token.
    """
    return assemble_sequences(pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to the folder's `documents`. Each publishes <output>/<stage>/rows.parquet for the next to read.

    The output defaults to a new folder in the shared one. Given the output of a stopped run, this resumes it.
    """
    output = output or make_work_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and Manifests(spark, f"{output}/{name}").version > 0
        if not resuming:
            with publish_new_version(spark, f"{output}/{name}") as new_version:
                stage(spark, docs, sf_dir).write.parquet(
                    f"{new_version.path}/rows.parquet"
                )
        docs = read_table(spark, f"{output}/{name}/rows.parquet")
    return docs
