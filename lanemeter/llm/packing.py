"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The search uses only piece lengths. Pieces are hash-partitioned into cohorts of bounded size, each
with the same length distribution as the whole corpus. Each cohort is solved with an island-model
grouping genetic algorithm. Each island runs as a task, and between epochs a shuffle migrates a
copy of its best packing to the next island in a ring topology.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lanemeter.llm import arrays, corpus, tokens
from lanemeter.llm.grouping_ga import Island
from lanemeter.session import staged

SEQUENCE_LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"
_POPULATION_SCHEMA = (
    "cohort BIGINT, island BIGINT, n_bins BIGINT, sizes ARRAY<BIGINT>, bins ARRAY<INT>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Results depend on `seed`, never on how Spark executes the job."""

    cohort_pieces: int = 4000
    islands: int = 4
    population: int = 4
    epochs: int = 3
    generations: int = 30
    seed: int = 0


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of `length` plus a remainder.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, its `length`, and
    its `ids` as little-endian uint32 values. A null or empty text yields one piece containing only
    `eos_id`. The package's conventions for ids and extra columns apply, and empty input returns
    no rows.
    """
    encoder = corpus.broadcast_with_code(
        documents.sparkSession, tokens.Encoder(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, tokens.MAX_BATCH_BYTES):
            encoded = encoder.value.encode(batch["text"]).by_text()
            ids = np.insert(encoded.values, encoded.bounds[1:], eos_id)
            sizes = encoded.sizes + 1
            n_pieces = -(-sizes // length)
            doc_index = arrays.row_indices(n_pieces)
            piece_index = arrays.concat_ranges(0, n_pieces)
            lengths = np.minimum(sizes[doc_index] - piece_index * length, length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * length,
                    "length": lengths,
                    "ids": arrays.Ragged(
                        ids, arrays.sizes_to_offsets(lengths)
                    ).to_binary(),
                }
            )

    return corpus.select_texts(documents).mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_pieces(
    pieces: DataFrame,
    length: int = SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row from `tokenize_into_pieces` a `sequence_id` and a contiguous `offset` in it.

    A full-length piece gets its own sequence, and a longer one raises ValueError. Ties in length
    are broken by `doc_id` and `piece`. Sequence ids are unique but not consecutive.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"))
    n_pieces, max_piece_length = pieces.agg(count("*"), F.max("length")).first()
    if n_pieces and max_piece_length > length:
        raise ValueError(
            f"A piece of {max_piece_length} tokens fits no sequence of {length}."
        )
    n_cohorts = max(1, -(-n_pieces // config.cohort_pieces))
    cohorts = staged(
        pieces.groupBy(
            pmod(xxhash64("doc_id", "piece"), lit(n_cohorts)).alias("cohort")
        ).agg(
            sort_array(collect_list(struct("length", "doc_id", "piece"))).alias(
                "members"
            )
        )
    )
    best_packings = _find_best_packings(cohorts, length, config)
    binned = cohorts.join(best_packings.hint("merge"), "cohort").select(
        "cohort", inline(arrays_zip("members", "bins"))
    )
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = binned.select(
        "members.*",
        (col("bins").cast("bigint") * n_cohorts + col("cohort")).alias("sequence_id"),
    ).withColumn("offset", coalesce(F.sum("length").over(preceding_window), lit(0)))
    return pieces.join(assignments.drop("length"), ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per sequence, with its `ids` and `pieces`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def genetic_packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a sequence of at most 2048 tokens."""
    pieces = tokenize_into_pieces(
        corpus.read_corpus(spark, data_dir), tokens.get_tokenizer_path(TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _find_best_packings(
    cohorts: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each cohort's `bins` assignment that uses the fewest bins across all islands."""
    individuals = cohorts.select(
        "cohort",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("members.length").cast("array<bigint>").alias("sizes"),
        lit(None).cast("array<int>").alias("bins"),
    )
    # The rows are few but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(cohorts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(config.epochs):
        islands = individuals.repartition(n_partitions, "cohort", "island").groupBy(
            "cohort", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_function(epoch, capacity, config), _POPULATION_SCHEMA
        )
    best_packing = F.min(struct("n_bins", "bins"))
    return individuals.groupBy("cohort").agg(best_packing["bins"].alias("bins"))


def _make_epoch_function(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that evolves an island for one epoch.

    Survivors stay on the island, and a copy of the best one migrates to the next island.
    """

    def evolve_island(table: pa.Table) -> pa.Table:
        cohort_id = table["cohort"][0].as_py()
        island_id = table["island"][0].as_py()
        sizes = table["sizes"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, cohort_id, island_id, epoch])
        island = Island(sizes, capacity, rng)
        input_packings = (bins.values.to_numpy() for bins in table["bins"].drop_null())
        population = sorted(input_packings, key=np.ndarray.tobytes)
        population = population or island.founders(config.population)
        survivors = island.evolve(population, config.population, config.generations)
        output_packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "cohort": [cohort_id] * len(output_packings),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % config.islands],
                "n_bins": [int(bins.max()) + 1 for bins in output_packings],
                "sizes": [sizes] * len(output_packings),
                "bins": output_packings,
            }
        )

    return evolve_island
