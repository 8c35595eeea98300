"""Jobs that run a corpus operator on the ``documents`` table and return a per-document report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from riskloom.llm import (
    curriculum,
    exact_dedup,
    line_dedup,
    passage_dedup,
    phrases,
    pieces,
    sanitise,
    sharding,
    simhash,
    toxicity,
)
from riskloom.llm.documents import (
    DOC_ID,
    LABELS,
    SOURCE,
    TEXT,
    null_to_empty,
    read_corpus,
)
from riskloom.operators.ordering import RANK, with_rank
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SHARD_COUNT = 40
# Source weights start equal and then diverge, averaging 3, 1 and 2 over the full training run.
WEIGHT_CYCLE = [[2.0, 3.0, 4.0], [2.0, 0.75, 0.5], [2.0, 2.25, 1.5]]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_corpus(spark, data_dir)
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document and the terms that could reveal it.

    Spans are formatted as kind:start:end. ``base_sha256`` hashes only the pattern-matched spans.
    """

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    entities = F.filter("spans", lambda span: span["kind"] != sanitise.TERM)
    return sanitise.sanitise(read_corpus(spark, data_dir)).select(
        DOC_ID,
        *(count_spans(kind).alias(f"n_{kind}") for kind in sanitise.ENTITY_KINDS),
        sha2(format_spans(entities), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(sanitise.TERM).alias("n_terms"),
        sha2(TEXT, 256).alias("sanitised_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained document and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a training mix of 150% of the corpus and count the words sampled from each document."""
    docs = read_corpus(spark, data_dir)
    return curriculum.plan_curriculum(docs, build_cyclic_schedule(docs)).select(
        DOC_ID,
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as its four best SentencePiece segmentations, and decode the best."""
    return encode_documents(
        read_corpus(spark, data_dir), pieces.PieceModel.load(model_path)
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents from all but the last; hash the result."""
    docs = read_corpus(spark, data_dir)
    cleaned = line_dedup.remove_repeated_lines(
        docs, min_chars=40, min_documents=5, keep="last"
    )
    return cleaned.select(
        DOC_ID, "n_lines", "n_dropped", sha2(TEXT, 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise overlap."""
    return phrases.with_fingerprints(read_corpus(spark, data_dir)).select(
        DOC_ID, "fingerprint"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate passages and report the removed spans and remaining text."""

    def sum_span_lengths(spans_col: str) -> Column:
        lengths = transform(spans_col, lambda span: span["end"] - span["start"])
        return aggregate(
            lengths, lit(0).cast("bigint"), lambda acc, length: acc + length
        )

    return passage_dedup.remove_repeated_passages(read_corpus(spark, data_dir)).select(
        DOC_ID,
        sum_span_lengths("repeated").alias("repeated_chars"),
        sum_span_lengths("removed").alias("removed_chars"),
        col("removed").alias("removed_spans"),
        TEXT,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a quarter of the labels held out from training."""
    docs = read_corpus(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    score = col(toxicity.SCORE)
    return toxicity.with_toxicity(docs, model).select(
        DOC_ID,
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 40 shards and report each one's placement with 40 and 41 shards.

    ``law`` names the layout guarantee: placement depends only on the document key and shard count.
    """
    path = OutputFolder.for_job(spark, output_dir, "shard_manifest").path("shards")
    docs = read_corpus(spark, data_dir)
    resharded = sharding.compute_placement(
        col(DOC_ID), sharding.build_uniform_topology(SHARD_COUNT + 1)
    )
    return sharding.write_shards(
        docs, sharding.build_uniform_topology(SHARD_COUNT), path
    ).select(
        DOC_ID,
        (octet_length(null_to_empty(TEXT)).cast("bigint") + 16).alias("size"),
        crc32(null_to_empty(TEXT).cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        sharding.SHARD,
        "slot",
        resharded[sharding.SHARD].alias("grown_shard"),
        "region",
        "rack",
    )


def build_cyclic_schedule(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` curves to sources round-robin, in code point order, nulls last."""
    sources = with_rank(docs.select(SOURCE).distinct(), [asc_nulls_last(SOURCE)])
    curve_index = ((col(RANK) - 1) % len(WEIGHT_CYCLE)).cast("int")
    return sources.select(SOURCE, lit(WEIGHT_CYCLE)[curve_index].alias("weights"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, LABELS).filter(~_is_held_out())


def encode_documents(
    docs: DataFrame, model: pieces.PieceModel, keep: Sequence[str] = (DOC_ID,)
) -> DataFrame:
    """Return each row's ``keep`` columns, its segmentations and whether the best round-trips."""
    return pieces.tokenize(docs, model).select(
        *keep,
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        "score",
        "alternatives",
        "round_trip",
    )


def _is_held_out() -> Column:
    return (crc32(col(DOC_ID).cast("string").cast("binary")) % 4).eqNullSafe(2)
