"""Small synthetic corpora and shared helpers for the tests."""

import random
from concurrent.futures import ThreadPoolExecutor

from salesmart.session import create_small_dataframe

DOCUMENT_DDL = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_found",
    "row_key",
    "_row_key",
    "_document",
    "_language",
    "_verdict",
    "node",
    "first",
    "count",
    "rank",
    "line",
    "features",
    "leaks",
    "weight",
    "col",
    "dotted.name",
)

_SYLLABLES = (
    "ba be bi bo bu ka ke ki ko ku la le li lo lu ma me mi mo mu ta te ti to tu".split()
)
_FUNCTION_WORDS = "the of and to in is it on".split()


def words(count, seed, syllables=_SYLLABLES, function_words=_FUNCTION_WORDS):
    """Generate synthetic words, about a third of which are common function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(function_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(count, seed, **vocabulary):
    return " ".join(words(count, seed, **vocabulary))


def apply_random_edits(tokens, num_edits, seed):
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(result))
        inserted = [f"x{rng.randrange(5)}"][: rng.randint(0, 3)]
        result[position : position + rng.randint(0, 1)] = inserted
    return result


def create_documents_df(spark, rows):
    """Create a DataFrame of up to three partitions from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(spark, padded_rows, DOCUMENT_DDL).coalesce(3)


def with_conflicting_columns(df):
    """Add each of ``CONFLICTING_COLUMNS``, using the column name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def run_concurrently(**jobs):
    """Run jobs in parallel, as none saturates the cores, and return completed futures by name."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}


def min_component_ids(ids, edges):
    """Return the minimum non-null ID in each node's component. Edges are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
