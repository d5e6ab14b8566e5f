"""Synthetic documents and helpers for the corpus tests. All words are invented."""

import random
from collections import Counter

import duckdb
from pyspark.sql.functions import lit

from churnsift.llm import sql
from churnsift.sources.tables import create_literal_df

SYLLABLES = "ba ko ri mu sel tan vo pi dra ne lu gé zö ña".split()
# Column names that the operators use internally.
CLASHING_NAMES = (
    "id count score kept digest spans start stop words window document id_hash text_hash routes "
    "bucket group label host path rule verdict address payload length offset license n_hit"
).split()
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "One"),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "ΟΔΟΣ İstanbul e\u0301 日本語\u00a0😀 \x00 it's <|endoftext|> 1234"),
]


def generate_text(seed, num_words):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    extra_cols = [
        name for name in (*CLASHING_NAMES, "odd.name") if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in extra_cols))


def collect_multiset(df):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(result, data_dir, job_name):
    """Assert that a job's result matches its reference SQL run on the same data directory."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql.statement(job_name))
        assert result.columns == expected.columns
        assert collect_multiset(result) == Counter(expected.fetchall())


def find_connected_components(edges):
    """Map each ID in ``edges`` to the lowest ID in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
