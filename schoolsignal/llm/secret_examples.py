"""Synthetic labelled findings for training on a corpus that has no reviewed findings yet.

All values are randomly generated, so none is a real credential. Both classes are embedded in text
from the corpus, which prevents the language of the context from leaking the label to the network.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from schoolsignal.llm.batches import (
    Columns,
    bounded_sample,
    flat_map_texts,
    sanitized_text,
)
from schoolsignal.llm.secret_network import AFTER, BEFORE

FINDING_FIELDS = "before string, value string, after string, is_secret boolean"

HEX = string.digits + "abcdef"
BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"
VOWELS = "aeiouy"
CONSONANTS = "bcdfghjklmnprstvwz"
# Publicly documented access token prefixes.
TOKEN_PREFIXES = "ghp_ gho_ glpat- xoxb- sk- sk_live_ hf_ npm_ AIza eyJ".split()
# Key names and phrases that precede secrets, and those that precede harmless IDs and digests.
SECRET_NAMES = (
    """password pwd passphrase secret client_secret secret_access_key token auth api_key
    access_key private_key signing_key credential""".split()
)
SECRET_CONTEXT_PREFIXES = (
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "the key is ",
    "log in with ",
)
HARMLESS_NAMES = (
    """id request_id trace_id uuid sha256 md5 checksum etag digest build order
    cache_key sort_key public_key""".split()
)
HARMLESS_CONTEXT_PREFIXES = (
    "commit ",
    "revision ",
    "sha512-",
    "data:image/png;base64,",
    "/watch?v=",
    "ref. ",
)
ASSIGNMENTS = ('{} = "', "{} = '", "{}=", "{}: ", '"{}": "', "--{} ")
# Vocabulary for readable identifiers and placeholders.
WORDS = """your example default user account report value config service get update final version
    image data here name linux test summer""".split()


def generate_synthetic_findings(
    docs: DataFrame, texts: int = 500, per_text: int = 32
) -> DataFrame:
    """Generate labelled findings with schema ``FINDING_FIELDS``, about half of them secrets.

    Args:
        docs: The corpus. If it has fewer than ``texts`` documents, numeric strings pad the sample.
        texts: Number of documents to use as context, sampled by row hash.
        per_text: Number of findings to generate per document.
    """
    sample_df = bounded_sample(
        docs.select("doc_id", sanitized_text()), texts, "doc_id", "text"
    )
    padding_df = docs.sparkSession.range(texts).selectExpr("string(id) AS text")
    context_df = (
        sample_df.select("text")
        .union(padding_df)
        .orderBy(-length("text"), "text")
        .limit(texts)
    )

    def generate_batch(contexts: list[str]) -> tuple[np.ndarray, Columns]:
        rngs = [random.Random(text) for text in contexts]
        text_indices = np.repeat(np.arange(len(contexts)), per_text)
        findings = [_generate_finding(rngs[i], contexts[i]) for i in text_indices]
        return text_indices, dict(
            zip(("before", "value", "after", "is_secret"), zip(*findings))
        )

    return flat_map_texts(context_df, [], generate_batch, FINDING_FIELDS)


def _generate_finding(draw: random.Random, context: str) -> tuple[str, str, str, bool]:
    is_secret = draw.random() < 0.5
    prefix, value, suffix = (
        _generate_secret if is_secret else _generate_hard_negative
    )(draw)
    quote = prefix[-1:] if prefix.endswith(("'", '"')) else ""
    insert_pos = context.find(" ", draw.randint(0, len(context))) + 1
    before = context[max(insert_pos - BEFORE, 0) : insert_pos] + prefix
    after = (
        quote + suffix + draw.choice("  \n") + context[insert_pos : insert_pos + AFTER]
    )
    return before[-BEFORE:], value, after[:AFTER], is_secret


def _generate_secret(draw: random.Random) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a positive example.

    The value is either a known-format token, with or without a context prefix, or a random string
    or password whose prefix suggests a credential.
    """
    prefix = _generate_context_prefix(draw, SECRET_NAMES, SECRET_CONTEXT_PREFIXES)
    token = draw.choice(TOKEN_PREFIXES) + _random_string(draw, BASE62, 24, 64)
    password = draw.choice(["", draw.choice(WORDS).title()])
    password += _random_string(draw, BASE62 + "!#%*", 8, 16)
    password = draw.choice([password, _random_word_or_number(draw)])
    return draw.choice(
        [
            (draw.choice([prefix, ""]), token, ""),
            (prefix, _random_token(draw), ""),
            (prefix, _random_token(draw), ""),
            (prefix, password, ""),
            (
                f"{draw.choice(['https', 'postgres'])}://{draw.choice(WORDS)}:",
                password,
                "@host",
            ),
        ]
    )


def _generate_hard_negative(draw: random.Random) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a negative example that resembles a secret.

    The value is a random string with a harmless prefix, a readable identifier, or a placeholder.
    """
    words = draw.choices(WORDS, k=draw.randint(3, 5))
    number = str(draw.randint(1, 3000))
    prefix = _generate_context_prefix(draw, HARMLESS_NAMES, HARMLESS_CONTEXT_PREFIXES)
    identifier = draw.choice(
        [
            draw.choice("-_/").join(draw.sample([*words, number], len(words) + 1)),
            words[0] + "".join(map(str.title, words[1:])) + draw.choice(["", number]),
            "-".join(
                _random_string(draw, HEX, size, size) for size in (8, 4, 4, 4, 12)
            ),
            _random_string(draw, string.digits, 14, 20)
            + _random_string(draw, string.ascii_lowercase, 1, 5),
        ]
    )
    template = draw.choice(["{}", "<{}>", "${{{}}}", "settings.{}", "os.environ.{}"])
    placeholder = template.format(
        draw.choice([str.upper, str.lower])("_".join(words[:3]))
    )
    masked = draw.choice("x*X") * draw.randint(8, 32)
    return draw.choice(
        [
            (prefix, _random_token(draw), ""),
            (prefix, _random_token(draw), ""),
            (prefix, _random_word_or_number(draw), ""),
            (draw.choice([prefix, "", ""]), identifier, ""),
            (draw.choice([prefix, "", ""]), identifier, ""),
            (
                _generate_context_prefix(draw, SECRET_NAMES, SECRET_CONTEXT_PREFIXES),
                draw.choice([placeholder, masked]),
                "",
            ),
        ]
    )


def _generate_context_prefix(
    draw: random.Random, names: Sequence[str], phrases: Sequence[str]
) -> str:
    if draw.random() < 0.25:
        return draw.choice(phrases)
    return draw.choice(ASSIGNMENTS).format(
        draw.choice([str.lower, str.upper])(draw.choice(names))
    )


def _random_token(draw: random.Random) -> str:
    return _random_string(draw, draw.choice([HEX, HEX.upper(), BASE62, BASE64]), 16, 64)


def _random_word_or_number(draw: random.Random) -> str:
    """Return a digit string or a pronounceable word in lower, upper or title case."""
    syllables = range(draw.choice([2, 3, 4, draw.randint(5, 10)]))
    word = "".join(
        _random_string(draw, CONSONANTS, 1, 2) + draw.choice(VOWELS) for _ in syllables
    )
    number = _random_string(draw, string.digits, 4, 16)
    return draw.choice([word, word, word.title(), word.upper(), number])


def _random_string(
    draw: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))
