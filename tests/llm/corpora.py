"""Generators for small synthetic test corpora."""

import random

from tests.helpers import frame

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zé ñu".split()


def make_documents_df(spark, texts):
    """Create a documents DataFrame from a mapping of ids to texts."""
    return frame(spark, "doc_id bigint, text string", *texts.items())


def words(rng: random.Random, count):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, lines=4):
    sentences = (" ".join(words(rng, rng.randint(6, 30))) for _ in range(lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_low_quality_text(rng: random.Random, lines=4):
    """Generate text that is all caps, symbol-heavy or a single repeated word."""
    text = generate_prose(rng, lines)
    repetitive_text = "\n".join([" ".join(words(rng, 1) * 20)] * lines)
    return rng.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", " ## "), repetitive_text]
    )


def replace_random_words(rng: random.Random, original, num_edits):
    """Return a copy of a word list with randomly chosen words replaced."""
    result = list(original)
    for _ in range(num_edits):
        result[rng.randrange(len(result))] = f"edit{rng.randrange(10**9)}"
    return result
