"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import product

DOCS_SCHEMA = "doc_id bigint, text string"
_WORDS = [
    "".join(letters)
    for letters in product(
        "bdfgklmnprstç", "aeioué", "lmnrsß", ["a", "o", "ung", "ationen"]
    )
]

# Inputs that have caused bugs in tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces   and more    \n\n\nlines \n end ",
    "no break   wide space    　x \u0085y\n z",
    "it's we'll 'quoted', a.b,c... 12,345.67 x.'s",
    "日本語のテキスト 한국어 🙂👩‍👩‍👧 é İstanbul ǅ ﬁ",
    "nul\x00byte \x01 \x1c\x1f \x7f � \U0010ffff",
    "<s> </s> <unk> <0x41> a  <|endoftext|> b\n\n<|endoftext|>\n<|endoftext|>. <|endof text|>",
    "▁marked ▁▁ spaces▁ " + " " * 41 + "x",
    "a" * 5_000,
]


def generate_words(seed, length):
    """Generate a list of synthetic words, deterministic for a given seed."""
    return random.Random(seed).choices(_WORDS, k=length)


def text(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def apply_random_edits(words, n_edits, seed):
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    words, rng = list(words), random.Random(seed)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = rng.choices(_WORDS, k=n_inserted)
    return words


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with operator-generated columns, plus one that requires quoting."""
    return df.selectExpr(
        "*",
        *(
            f"'own' AS `{name}`"
            for name in ("key", "row", "count", "_salt", "a.b", *names)
        ),
    )


def assert_no_python_in_plan(spark, action):
    """Assert that no query triggered by ``action`` has a Python operator in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_recent_executions():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 100), 100
        )
        return {
            (execution := executions.apply(k)).executionId(): execution
            for k in range(executions.size())
        }

    previous_executions = get_recent_executions()
    action()
    new_plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id not in previous_executions
    ]
    assert new_plans
    assert not [
        marker
        for plan in new_plans
        for marker in ("Python", "InPandas", "InArrow", "ExistingRDD")
        if marker in plan
    ]
