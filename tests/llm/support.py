"""Test corpus builders and reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark, schema, rows):
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(3)


def documents(spark, rows):
    return frame(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def read_parquet_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def shingles(text, width):
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    return {
        words[start : start + width] for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_components(rows, width, percent):
    """Return (ID, shingle count, component ID, degree) per row by comparing all pairs that share a shingle."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    postings = defaultdict(list)
    for index, row_shingles in enumerate(shingle_sets):
        for shingle in row_shingles if rows[index][0] is not None else ():
            postings[shingle].append(index)
    degrees = Counter()
    groups = [{index} for index in range(len(rows))]
    for (a, b), overlap in Counter(
        pair for indices in postings.values() for pair in combinations(indices, 2)
    ).items():
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if groups[a] is not groups[b]:
                for member in (merged := groups[a] | groups[b]):
                    groups[member] = merged
    return [
        (row[0], len(shingle_sets[i]), min(rows[j][0] for j in groups[i]), degrees[i])
        for i, row in enumerate(rows)
    ]
