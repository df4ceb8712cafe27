"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.support import (
    assert_same_rows,
    get_sql_definitions,
    create_df,
    collect_sorted_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string"
CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "row block draw key node kept n_words hits score shard slot segment start weight text_hash "
    "matches licence verdict payload digest n_turns _group _slice a.b group kind vector scope "
    "copies symbols number term terms rank floor"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\u00a0b\u2003c\x1cd\x85e",
    "🙂 É\0x",
    "\n\n",
]


def generate_words(seed, length):
    """Generate random words that have almost no overlap with those from other seeds."""
    rng = random.Random(seed)
    return ["the" if i % 7 == 3 else f"w{rng.randrange(10**6)}" for i in range(length)]


def text_of(*pieces):
    return " ".join(word for piece in pieces for word in piece)


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame with the rows spread across several partitions."""
    return create_df(spark, schema, list(rows)).repartition(3)


def add_conflicting_columns(df, *exclude):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in exclude]
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def write_corpus(spark, folder, **tables):
    """Write the corpus tables as Parquet and return the folder. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        create_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def assert_matches_sql(spark, query, folder):
    """Assert that the query's rows and types match its SQL definition, for the columns the SQL selects."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        expected = pa.table(connection.sql(get_sql_definitions()[query.__name__]))
    actual = query(spark, folder).toArrow().select(range(expected.num_columns))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
