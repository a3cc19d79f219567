"""Test helpers and small corpora for the text operators. All texts defined here are synthetic."""

import random

from pyspark.sql.functions import lit

from reachwise.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key _key _fresh _edit _url _best node size count score grade pool piece ids tokens token rule"
    " component digest labels elements row_key template part n_parts vector cell removed_spans"
).split()


def table(spark, schema, rows, clashing=True):
    """Create a multi-partition DataFrame from tuples, optionally adding conflicting columns."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    df = create_local_dataframe(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if clashing and name not in column_names
    }
    return df.withColumns(extra_columns)


def documents(spark, rows, clashing=True):
    """Create a DataFrame from (doc_id, text) tuples."""
    return table(spark, "doc_id bigint, text string", rows, clashing)


def generate_text(seed, num_words, line_words=None):
    """Generate deterministic text from random words mixed with common stop words."""
    rng = random.Random(seed)
    stop_words = ["the", "a", "of", "and", "is"]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices("aeiklmnorst", k=6))
        )
        for _ in range(num_words)
    ]
    step = line_words or max(num_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, num_words, step)
    )


def replace_random_words(text, seed, num_words):
    """Replace `num_words` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = f"changed{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows():
    """Return documents with null, empty and very long texts, and null and duplicate IDs."""
    duplicate_text = generate_text("repeated", 40, line_words=8)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\n\r\n "),
        (9004, generate_text("long", 120_000, line_words=12)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, generate_text("first", 30, line_words=6)),
        (9006, generate_text("second", 30, line_words=6)),
        (None, generate_text("unnamed", 30, line_words=6)),
        (None, None),
        (-(2**63), "ÜNÏ çödé 字 😀 \x00 \u00a0 <|endoftext|>"),
        (2**63 - 1, "one"),
    ]


def load_sample_documents(sample):
    """Load the sample corpus as (doc_id, text) tuples, ordered by ID."""
    path = f"{sample.folder}/documents.parquet"
    return sample.database.sql(
        f"SELECT doc_id, text FROM '{path}' ORDER BY doc_id"
    ).fetchall()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = df.select(*(columns or ["*"])).collect()
    return sort_null_safe(map(tuple, rows))


def sort_null_safe(rows):
    """Sort tuples that may contain nulls."""
    return sorted(rows, key=repr)


def brute_force_components(rows, sets, threshold):
    """Return the minimum ID in each row's connected component, using all-pairs Jaccard."""
    labels = list(range(len(rows)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            min_size, max_size = sorted((len(left), len(right)))
            if (
                labels[i] == labels[j]
                or not min_size
                or min_size < threshold * max_size
            ):
                continue
            overlap = len(left & right)
            if overlap >= threshold * (min_size + max_size - overlap):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    min_id_by_label = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return [min_id_by_label.get(label) for label in labels]


def assert_native_plan(df):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop"):
        assert operator not in plan
