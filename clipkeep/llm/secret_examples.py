"""Synthetic labelled findings for training the secret scanner until reviewed data is available.

All values are derived from the row number; none is or ever was a real credential. A value type
appears with both labels when only context can distinguish them, e.g. a hex token and a commit ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipkeep.llm.expressions import nested_literal
from clipkeep.llm.secret_scan import DICTIONARY
from clipkeep.session import checkpoint

# Templates for the text around a value; '{}' is the placeholder for the value.
_CONTEXT_TEMPLATES = {
    "credential": (
        'api_key = "{}"',
        "AUTH_TOKEN={}",
        "Authorization: Bearer {}",
        '"clientSecret": "{}",',
        "export SECRET_ACCESS_KEY={}",
        "log in with the token {} and",
        "password: '{}'",
        "postgres://admin:{}@db.example/app",
        "Server=db;Uid=app;Pwd={};",
        "passphrase: {}",
        "https://api.example/v2/items?token={}",
    ),
    "identifier": (
        'checksum = "{}"',
        "commit {}",
        'ETag: "{}"',
        '"requestId": "{}",',
        "sha256: {} is the key file",
        "trace_id={}",
    ),
    "setting": ('"name": "{}",', "class={}", "target = '{}'", 'title: "{}"'),
    "prose": (
        "{}",
        "as we saw, {} was there",
        "| {} |",
        "see ({}).",
        "and {} holds the key",
    ),
    "link": (
        "https://files.example/s/{}/view",
        "at www.shop.example/item/{} today",
        '<a href="http://cdn.example/app.{}.js">',
        "https://tube.example/play?list={}&t=5",
        "(https://wiki.example/{})",
        '<img src="data:image/gif;base64,{}">',
    ),
    "address": ("mailto:{}@mail.example", "write to sip:{}@voice.example"),
}
_ALL_CONTEXTS = ("credential", "identifier", "setting", "prose")

# (label, value types, contexts): the label assigned to each value type in each context.
_CASES = (
    (1, ("hex", "upper_hex", "base64", "uuid", "password"), ("credential",) * 3),
    (1, ("service_key",), ("credential", "setting", "prose") * 2),
    (1, ("base64",), ("setting", "prose")),
    (0, ("hex", "upper_hex", "uuid"), ("identifier", "setting", "prose")),
    (0, ("base64",), ("identifier",) * 2),
    (0, ("camel_case", "joined_words", "placeholder", "long_word"), _ALL_CONTEXTS),
    (0, ("number",), ("identifier", "setting", "prose")),
    (0, ("long_word",), ("prose",) * 2),
    (1, ("password",), ("credential",) * 2),
    (1, ("service_key",), ("link",)),
    (0, ("base64", "base64", "base64", "hex", "uuid", "joined_words"), ("link",)),
    (0, ("word", "password"), ("address",)),
    (0, ("word", "code"), ("credential", "credential", "setting")),
)
# Credentials are more common in config files and false positives in sample files, but both can
# occur anywhere.
_NEUTRAL_PATHS = (
    "",
    "",
    "src/client.py",
    "notes.txt",
    "docs/setup.md",
    "config/app.yaml",
)
_PATHS_BY_LABEL = {
    0: (*_NEUTRAL_PATHS, "tests/data.json", "yarn.lock"),
    1: (*_NEUTRAL_PATHS, ".env", "deploy/run"),
}
_KEY_PREFIXES = ("AKIA", "AIza", "eyJ", "ghp_", "glpat-", "sk_live_", "xoxb-")
_SYLLABLES = (
    "al ar bra cht con da el ent io ir ku lm mo ng ous pre rs schw str ty ul ve".split()
)


def generate_synthetic_findings(spark: SparkSession, count: int = 4_000) -> DataFrame:
    """Generate ``count`` deterministic findings for ``train_secret_model``."""
    cases = [
        {
            "label": label,
            "kind": kind,
            "surroundings": _CONTEXT_TEMPLATES[context],
            "paths": _PATHS_BY_LABEL[label],
        }
        for label, kinds, contexts in _CASES
        for kind in kinds
        for context in contexts
    ]
    fields = (
        "label: int, kind: string, surroundings: array<string>, paths: array<string>"
    )
    case = _random_choice(cases, "case", f"struct<{fields}>")
    values = F.create_map(
        *(
            col
            for kind, value in _generate_values().items()
            for col in (F.lit(kind), value)
        )
    )
    template_parts = F.split(
        _random_element(F.col("surroundings"), "surroundings"), r"\{\}"
    )
    sampled_cases = spark.range(count, numPartitions=1).select("id", case.alias("case"))
    return checkpoint(
        sampled_cases.select("id", "case.*").select(
            _random_element(F.col("paths"), "path").alias("path"),
            template_parts[0].alias("before"),
            values[F.col("kind")].alias("value"),
            template_parts[1].alias("after"),
            "label",
        )
    )


def _generate_values() -> dict[str, Column]:
    """Map each value type to a column expression that generates a synthetic value."""
    hex_digest = F.sha2(F.col("id").cast("string"), 512)
    base64_digest = F.left(F.base64(F.unhex(hex_digest)), F.lit(72))
    alphanumeric = F.translate(base64_digest, "+/", "")
    words = F.array(*(_random_choice(DICTIONARY, f"word {i}") for i in range(4)))
    syllables = F.concat(
        *(_random_choice(_SYLLABLES, f"syllable {i}") for i in range(12))
    )
    word = F.left(syllables, 16 + _random_index("length", 10))
    joined = F.replace(
        F.array_join(words, " "), F.lit(" "), _random_choice("-_/.", "joint")
    )
    hexadecimal = F.left(
        hex_digest, _random_choice((24, 32, 40, 48, 64), "length", "int")
    )
    key = F.left(alphanumeric, 16 + _random_index("length", 30))
    return {
        "hex": hexadecimal,
        "upper_hex": F.upper(hexadecimal),
        "base64": F.left(base64_digest, 20 + _random_index("length", 50)),
        "uuid": F.regexp_replace(
            hex_digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "password": F.concat(
            _random_element(
                F.array(F.left(alphanumeric, F.lit(8)), F.initcap(words[0]), words[0]),
                "start",
            ),
            _random_index("number", 1000).cast("string"),
            _random_choice([*"!#$%&*", "", ""], "symbol"),
        ),
        "word": _random_element(
            F.array(F.left(syllables, 6 + _random_index("length", 9)), words[0]),
            "origin",
        ),
        "code": F.concat(
            words[0],
            _random_choice("._", "joint"),
            words[1],
            _random_choice(["", "()", "(", "["], "end"),
        ),
        "service_key": F.concat(
            _random_choice(_KEY_PREFIXES, "prefix"),
            _random_element(F.array(key, F.upper(key)), "letter case"),
        ),
        "camel_case": F.replace(F.initcap(F.array_join(words, " ")), F.lit(" ")),
        "joined_words": _random_element(
            F.array(joined, F.upper(joined)), "letter case"
        ),
        "placeholder": F.repeat(
            _random_choice("xX0*-", "filler"), 8 + _random_index("length", 40)
        ),
        "long_word": _random_element(
            F.array(word, F.initcap(word), F.upper(word)), "letter case"
        ),
        "number": F.left(
            F.translate(hex_digest, "abcdef", "-"), 16 + _random_index("length", 8)
        ),
    }


def _random_index(salt: str, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), num_choices).cast("int")


def _random_element(choices: Column, salt: str) -> Column:
    return choices[_random_index(salt, F.size(choices))]


def _random_choice(choices: Sequence, salt: str, data_type: str = "string") -> Column:
    return _random_element(nested_literal(list(choices), f"array<{data_type}>"), salt)
