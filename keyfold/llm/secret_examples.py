"""Synthetic training examples for the secret tagger, for use when no labelled data is available.

Random credentials and hard negatives (harmless lookalikes) are inserted into corpus excerpts. This trains
the tagger to label the corpus's ordinary text as `OUTSIDE`, regardless of its language or noise.
"""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substr, xxhash64

EXAMPLE_SCHEMA = "text string, spans array<struct<start: int, end: int>>"

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# API key prefixes used by public services.
_KEY_PREFIXES = "AIza ghp_ gho_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- sk_live_ sk_test_ xoxb- xoxp-".split()
# Names of secret and non-secret settings.
_SECRET_NAMES = (
    "access_key access_token api_key apikey auth auth_token client_secret credentials db_password key pass passphrase "
    "passwd password private_key pwd secret secret_key signing_key token"
).split()
_PLAIN_NAMES = "build checksum commit email etag host id md5 name path port revision sha256 url user version".split()
_PLAIN_WORDS = "admin autumn default dragon example false garden localhost none orange production server true".split()
# (prefix, suffix) pairs that surround a value: generic assignments, then formats specific to secrets.
_ASSIGNMENT_TEMPLATES = (
    ("{} = ", ""),
    ("{}=", ""),
    ("{}: ", ""),
    ('{} = "', '"'),
    ("{} = '", "'"),
    ('{}="', '"'),
    ('"{}": "', '",'),
    ("export {}=", ""),
    ("--{} ", ""),
    ("{} ", ""),
    ("the {} is ", ""),
    ("<{}>", "</value>"),
    ("{} => '", "',"),
)
_SECRET_TEMPLATES = (
    ("Authorization: Bearer ", ""),
    ("Authorization: Basic ", ""),
    ("postgres://admin:", "@db:5432/app"),
)


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 4000, text_col: str = "text"
) -> DataFrame:
    """Generate `num_examples` labelled texts from excerpts of at most that many documents.

    Documents are sampled by text hash, so the result is deterministic. An empty corpus gives examples
    with no surrounding context.
    """
    text, seed = col(text_col), xxhash64(text_col)
    excerpt = substr(
        text,
        (pmod(seed, greatest(F.length(text) - 120, lit(1))) + 1).cast("int"),
        lit(120),
    )
    excerpts = docs.filter(text.isNotNull()).select(
        lit(0).alias("rank"), seed.alias("seed"), excerpt.alias("excerpt")
    )
    empty_excerpts = docs.sparkSession.range(num_examples).select(lit(1), "id", lit(""))
    sample = (
        excerpts.union(empty_excerpts)
        .distinct()
        .orderBy("rank", "seed")
        .limit(num_examples)
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            rows = [
                _generate_example(random.Random(row["seed"]), row["excerpt"])
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("text", pa.string()), ("spans", pa.list_(span_type))])
            )

    return sample.mapInArrow(generate_batches, EXAMPLE_SCHEMA)


def _generate_example(rng: random.Random, excerpt: str) -> dict:
    # Drop long words containing digits: they could be real secrets, which must not be labelled as negatives.
    words = [
        word
        for word in excerpt.split()[1:-1]
        if len(word) < 20 or not any(map(str.isdigit, word))
    ]
    is_config = rng.random() < 0.25
    insert_index = rng.randint(0, len(words))
    text = "" if is_config else "".join(word + " " for word in words[:insert_index])
    spans = []
    for _ in range(rng.randint(2, 4) if is_config else rng.randint(1, 2)):
        is_secret = rng.random() < 0.5
        prefix, value, suffix = (
            _generate_secret(rng)
            if is_secret
            else _generate_hard_negative(rng, words or _PLAIN_WORDS)
        )
        if is_secret:
            spans.append(
                {"start": len(text + prefix), "end": len(text + prefix + value)}
            )
        text += prefix + value + suffix + ("\n" if is_config else rng.choice("    \n"))
    return {
        "text": text if is_config else text + " ".join(words[insert_index:]),
        "spans": spans,
    }


def _generate_random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _generate_assignment(
    rng: random.Random, names: list[str], value: str
) -> tuple[str, str, str]:
    prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES)
    name = rng.choice(names)
    return (
        prefix.format(rng.choice((name, name, name.upper(), name.title()))),
        value,
        suffix,
    )


def _generate_secret(rng: random.Random) -> tuple[str, str, str]:
    """Return a random (prefix, credential, suffix). Distinctive, high-entropy keys may appear without context."""
    distinctive_values = (
        rng.choice(_KEY_PREFIXES) + _generate_random_string(rng, _ALPHANUMERIC, 20, 48),
        rng.choice(("AKIA", "ASIA"))
        + _generate_random_string(rng, string.ascii_uppercase + "234567", 16),
        "eyJ"
        + ".".join(
            _generate_random_string(rng, _ALPHANUMERIC + "_-", 16, 44) for _ in range(3)
        ),
        _generate_random_string(rng, _ALPHANUMERIC + "+/", 28, 64)
        + "=" * rng.randint(0, 2),
        _generate_random_string(rng, _ALPHANUMERIC, 20, 64),
    )
    ambiguous_values = (
        _generate_random_string(rng, _HEX, rng.choice((24, 32, 40, 64))),
        _generate_random_string(rng, _ALPHANUMERIC + "!#$%&*@_", 8, 20),
        rng.choice(_PLAIN_WORDS).title()
        + _generate_random_string(rng, string.digits, 1, 4)
        + rng.choice(("", "!")),
        rng.choice(_PLAIN_WORDS) + _generate_random_string(rng, string.digits, 1, 4),
    )
    draw = rng.random()
    if draw < 0.25:
        return "", rng.choice(distinctive_values), ""
    value = rng.choice(distinctive_values + ambiguous_values + ambiguous_values[:1])
    if draw < 0.35:
        prefix, suffix = rng.choice(_SECRET_TEMPLATES)
        return prefix, value, suffix
    return _generate_assignment(rng, _SECRET_NAMES, value)


def _generate_hard_negative(
    rng: random.Random, words: list[str]
) -> tuple[str, str, str]:
    """Generate a harmless value that resembles a secret, or a phrase that mentions one without containing it."""

    def random_digits(min_length: int, max_length: int | None = None) -> str:
        return _generate_random_string(rng, string.digits, min_length, max_length)

    def random_word() -> str:
        return rng.choice(words).strip(string.punctuation)

    values = (
        "-".join(
            _generate_random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        ".".join(random_digits(1, 3) for _ in range(rng.randint(2, 4))),
        f"{random_word()}.{random_digits(2)}@{random_word()}{random_digits(1)}.{rng.choice(_PLAIN_WORDS)}.{rng.choice(('com', 'org'))}",
        f"https://{random_word()}.example.org/{random_word()}/{random_digits(1, 6)}?page={random_digits(1)}",
        f"+{random_digits(1, 2)} ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
        f"{random_digits(4)}-{random_digits(2)}-{random_digits(2)}T{random_digits(2)}:{random_digits(2)}:{random_digits(2)}Z",
        random_digits(1, 19),
        "".join(rng.choice(_PLAIN_WORDS).title() for _ in range(rng.randint(2, 5))),
        "_".join(random_word() for _ in range(rng.randint(1, 4))),
    )
    draw = rng.random()
    if draw < 0.45:
        return "", rng.choice(values) + rng.choice(("", "", ".", ",", "!!", "***")), ""
    if draw < 0.6:
        connector = rng.choice(("", "", "is ", "for ", "of the "))
        return (
            f"{rng.choice(('the ', 'a ', ''))}{rng.choice(_SECRET_NAMES)} {connector}",
            random_word(),
            "",
        )
    return _generate_assignment(
        rng,
        _PLAIN_NAMES,
        rng.choice(
            (*values, *(_generate_random_string(rng, _HEX, n) for n in (32, 40, 64)))
        ),
    )
