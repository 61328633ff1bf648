"""Builders for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

from tests.compare import collect_rows

COLUMNS = "doc_id long, text string, lang string, source string"

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "row key id size count rank draw stream offset block epoch identity digest _cell".split()


def generate_text(seed, num_words, vocab_size=3000):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words in the text with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text[, lang[, source]]) tuples and add `CONFLICTING_COLUMNS`."""
    padded_rows = [
        (*row, "en", "web")[:2] + (*row[2:], "en", "web")[:2] for row in rows
    ]
    df = spark.createDataFrame(padded_rows, COLUMNS).repartition(num_partitions)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def edge_case_rows():
    """Return edge cases: nulls, blank and very long texts, duplicate rows and duplicate IDs."""
    duplicate_text = generate_text("twice", 40)
    return [
        (900, None, None, None),
        (901, "", "en", None),
        (902, " \t\r\n\n", None, "web"),
        (903, duplicate_text, "en", "web"),
        (903, duplicate_text, "en", "web"),
        (904, generate_text("one id", 30), "en", "web"),
        (904, generate_text("two texts", 30), "en", "web"),
        (None, generate_text("no id", 30), "en", "web"),
        (905, "z" * 300_000, "en", "web"),
        (906, generate_text("long", 30_000), "en", "web"),
        (-7, "Größe ΣΟΦΊΑ 汉字 😀 a b \x00", "de", "wéb"),
    ]


def column_by_id(df, column, key="doc_id"):
    return {row[key]: row[column] for row in collect_rows(df.select(key, column))}


def preserves_other_columns(df):
    return {tuple(row) for row in df.select(CONFLICTING_COLUMNS).collect()} <= {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }
