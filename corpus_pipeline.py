"""Pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Every result is materialized before the next stage reads it, so losing an executor never
recomputes an earlier stage. Null, empty and duplicate rows are handled as documented by each
stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom import runtime
from riskloom.llm import curriculum, exact_dedup, jobs, pieces, simhash, toxicity
from riskloom.llm.documents import DOC_ID, read_corpus
from riskloom.session import with_sql_defaults


@with_sql_defaults
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    model = toxicity.fit_toxicity(docs, jobs.read_training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


@with_sql_defaults
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


@with_sql_defaults
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


@with_sql_defaults
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and sort the result into training order."""
    return curriculum.mix_sources(docs, jobs.build_cyclic_schedule(docs))


@with_sql_defaults
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, along with its training ``step``."""
    steps_df = curriculum.with_training_steps(docs)
    return jobs.encode_documents(
        steps_df, pieces.PieceModel.load(), keep=[DOC_ID, curriculum.STEP]
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = runtime.stage(stage(spark, docs, sf_dir), name)
    return docs
