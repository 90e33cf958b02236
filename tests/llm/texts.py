"""Small test corpora. All words and documents are synthetic."""

import random

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from skytally.llm.tokenizing import resolve_tokenizer_path
from skytally.plain_sql import build_statement

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro ßu ta ve wi xo zü".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "count size score label words shingle start length ids digest sha256 keep_id kept host path "
    "rule line lines site part end rendered _salt _rows _winner"
).split()


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(seed, n_words=60):
    return " ".join(random_words(seed, n_words))


def make_revision_chains(n_chains=40, n_versions=12, n_words=200):
    """Generate revisions that each replace 3 or 4 words of the previous one, so no text matches its whole chain."""
    rng, texts = random.Random(0), []
    for chain_id in range(n_chains):
        words = random_words(f"chain {chain_id}", n_words)
        for _ in range(n_versions):
            texts.append(" ".join(words))
            for position in rng.sample(range(n_words), 3 + chain_id % 2):
                words[position] = random_text(rng.random(), 1)
    return list(enumerate(rng.sample(texts, len(texts))))


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n "),
    (-4, "one"),
    (-5, "ONE"),
    (-6, "Été 中文 😀 x\x00y <|endoftext|>  \n\nz"),
    (-7, random_text("very long", 30_000)),
    (-8, "a repeated row"),
    (-8, "a repeated row"),
    (-9, "an id with two texts"),
    (-9, "the greater of two texts"),
    (None, "a row without an id"),
    (2**62, "x" * 5_000),
]


def resolve_texts(rows):
    """Map IDs to texts as the operators do: drop null IDs, treat null text as empty, keep the max text per ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def table(spark, rows, **columns):
    """Create a three-partition DataFrame, adding a null column for each unused name in `CLASHING_COLUMNS`."""
    extra_columns = {
        name: pa.string() for name in CLASHING_COLUMNS if name not in columns
    }
    records = [dict(zip(columns, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(columns | extra_columns))
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def reference_token_ids(tokenizer_name, texts, end_id):
    """Encode each full text directly with the tokenizers library and append `end_id`."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def run_reference_sql(query_name, corpus_dir):
    """Run the named reference SQL query in DuckDB and return its rows."""
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{corpus_dir}/{view}.parquet").create_view(view)
        return conn.sql(build_statement(query_name)).to_arrow_table().to_pylist()
