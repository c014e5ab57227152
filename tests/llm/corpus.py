"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "key packed row part hash span first words position fingerprint component_id score terms "
    "removed suspects hit_words ids spans kept secrets vector node salt host verdict a.b"
).split()

type Rows = list[tuple[int | None, str | None]]


def generate_text(seed: object, num_words: int) -> str:
    """Generate words from random syllables. Each seed produces a different text."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne ru sta vo pé zi an dre fu gü ho".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(long_words: int = 30_000) -> Rows:
    """Return rows covering nulls, empty and very long texts, duplicate ids and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n "),
        (903, generate_text("long", long_words)),
        (904, generate_text("twice", 60)),
        (904, generate_text("twice", 60)),
        (905, generate_text("one", 60)),
        (905, generate_text("other", 60)),
        (None, generate_text("nameless", 60)),
        (None, None),
        (-7, "Ünï\x00code İ K 🙂🫠 日本語\r\n" * 9),
    ]


def make_dataframe(
    spark: SparkSession, schema: dict[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from the rows, with all `CONFLICTING_COLUMNS` added."""
    rows = list(rows)
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }
    extra = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra | columns))


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_dataframe(spark, {"doc_id": pa.int64(), "text": pa.string()}, rows)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component), key=id_order) for component in components
    ]
