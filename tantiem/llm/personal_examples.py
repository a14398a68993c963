"""Synthetic training data for the PII tagger, for users who have no labelled data yet.

Sentences are templates filled with random values, so none of them describes a real person.
Surnames and filler words are random syllables, so the tagger can only learn from shapes, cue words
and word classes. Append your own labelled rows to support additional kinds or languages.
"""

from __future__ import annotations

import random
import re
import string
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tantiem.llm.batches import ddl_to_arrow_schema, to_record_batch
from tantiem.llm.personal_patterns import Span
from tantiem.llm.word_classes import (
    DIGEST_WORDS,
    GIVEN_NAMES,
    OFFICE_WORDS,
    STREET_WORDS,
)

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template placeholders: # is a digit, % a number, ~ a word, ^ a capitalised word, & a hex string,
# $ an uppercase alphanumeric string, and ? any compound of words and numbers, as in a path or in
# code. § is a given name, ¶ a street word, ¤ an office word and ¬ a digest word.
# A kind in braces expands to one of its value templates, or to the template after its colon.
_VALUE_TEMPLATES = {
    "email": "~@~.com|~.~@~.org|~.%@~%.~.com|~_~%@~.net|~.%@~.~.~|^.^@~.de|~%@~-~.~",
    "ip": "%.%.%.%",
    "card": "################|#### #### #### ####|####-####-####-####|#### ###### #####",
    "phone": (
        "+# (###) ###-####|(###) ###-####|###-###-####|###.###.####|+## ## #### ####"
        "|+## ### #######|+###########"
    ),
    "id_number": "###-##-####|######-####|########-####",
    "name": "^ ^|^ ^|^ ^|^ ^ ^|^-^ ^|§ ^",
    "address": (
        "% ^ ¶|% ^ ¶|% ^ ^ ¶|%A ^ ¶|%B ^ ¶|#### ^ ¶|% rue ^|Calle ^ %|^ Straße %"
    ),
    "secret": "&|$",
}
_MENTION_TEMPLATES = (
    "{email}|{email}|write to {email}|Email: {email}|<{email}>|{ip}|{ip}|from {ip}|{card}|{card}"
    "|{card}|card number {card}|{phone}|{phone}|{phone}|call {phone}|Tel: {phone}|{id_number}"
    "|SSN {id_number}|Mr. {name}|Mrs. {name}|Ms. {name}|Dr. {name}|Mr {name}|Dear {name},"
    "|my name is {name}|Name: {name}|signed by {name}|contact {name}|Herr {name}|Frau {name}"
    "|Monsieur {name}|Madame {name}|Señor {name}|Señora {name}|{address}|{address}"
    '|lives at {address}|Address: {address}|token = "{secret}"|password={secret}'
    "|api_key: {secret}|secret={secret}|Bearer {secret}|{secret}"
    "|{name:§ ^}|{name:§ ^}|{name:§ ^}|^ {name:§ ^}|by {name:§ ^}|{address}|{id_number}|{phone}"
)
# Hard negatives: text that resembles PII but is not.
_NEGATIVE_TEMPLATES = (
    "^ ^|^ ^ ^|^ ^ ^ ^ ^|the ^ ^ ^,|by ^ ^|is ^ ^|~: ^ ^|~. ^ ^|^-^ ^|version #.#|Version %.|#.#.%"
    "|in 20##|####|####-##-##|##/##/####|##:##|% ~|% ^|% ^ ^|^ %|#,###,###|(%)|(####)|19##-19##"
    '|#######|ISBN ###-#-###-#####-#|~ = "~"|~=%|"~ ~"|https://~.com/~/%|www.~.org|@~|~-~|~_~'
    "|~%|~.~|% + % = %|% % %|the name of ^|contact the ~|the password is ~|token ~|dear ~"
    "|~'~|^'~|~^|^^|?|?|?|?|?|?|?|?|<~>|[~]|~(~, %)|~ = ~|~ = ?|“~” – ~;|#.####|>>> ~"
    "|contact ^ ¤|Dear ^ ¤,|signed by ^ ¤|¬ &|¬ &|¬: &|the ¬ &|^ ~ st|~ ~ ¶|~. ¶ ~|~ ~ road"
    "|the street|© 20## ^ ^|...|~!! ~!!|~*** ~***|^ ^ ^ ^ ^ ^ ^ ^ ^ ^|" + "^ " * 60
)
# Fraction of sentences with a spam-like repeated word, which should not be tagged as a long name.
_REPEAT_RATE = 0.06
_COMPOUND_PARTS = list(map("".join, product(["", *".-_/'+"], "~~^%")))
_COMMON_WORDS = (
    "the of and to in is a for with at by from der die und de la le el que".split()
)
_SYLLABLES = list(
    map("".join, product(["", *"bdfghjklmnprstvw"], "aeiouyéö", ["", *"dklmnrst"]))
)


def generate_example_table(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic sentences in ``text`` with their PII ``spans``."""
    batch = to_record_batch(
        list(zip(*generate_examples(count, seed))), ddl_to_arrow_schema(LABELLED_SCHEMA)
    )
    return spark.createDataFrame(pa.Table.from_batches([batch]))


def generate_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate the ``(text, spans)`` rows for :func:`generate_example_table`."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    parts = rng.choices(_MENTION_TEMPLATES.split("|"), k=rng.randint(0, 2))
    parts += rng.choices(_NEGATIVE_TEMPLATES.split("|"), k=rng.randint(0, 3))
    parts += rng.choices(
        ["~", "~", "^", rng.choice(_COMMON_WORDS)], k=rng.randint(1, 6)
    )
    if rng.random() < _REPEAT_RATE:
        word = _fill_template(rng.choice(["~", "¶", rng.choice(_COMMON_WORDS)]), rng)
        parts.append(" ".join([word.capitalize()] * rng.randint(8, 30)))
    rng.shuffle(parts)
    separators = [" "] * 6 + [", ", ". ", " | ", "!! "]
    template = "".join(part + rng.choice(separators) for part in parts).rstrip()
    text, spans = "", []
    for prefix, kind, value_template in re.findall(
        r"([^{]*)(?:\{(\w+):?([^}]*)\})?", template
    ):
        text += _fill_template(prefix, rng)
        if kind:
            value = _fill_template(
                value_template or rng.choice(_VALUE_TEMPLATES[kind].split("|")), rng
            )
            spans.append((kind, len(text), len(text) + len(value)))
            text += value
    use_uppercase = rng.random() < 0.05 and "ß" not in text
    return text.upper() if use_uppercase else text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(symbols, min_count: int, max_count: int) -> str:
        return "".join(rng.choices(symbols, k=rng.randint(min_count, max_count)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randint(1, rng.choice([9, 99, 255]))),
        "~": lambda: random_string(_SYLLABLES, 1, rng.choice([2, 3, 4, 12])),
        "^": lambda: random_string(
            _SYLLABLES, 1, rng.choice([2, 3, 4, 9])
        ).capitalize(),
        "§": lambda: rng.choice(GIVEN_NAMES),
        "¶": lambda: rng.choice(STREET_WORDS),
        "¤": lambda: rng.choice(OFFICE_WORDS),
        "¬": lambda: rng.choice(DIGEST_WORDS),
        "&": lambda: random_string("0123456789abcdef", 16, 48),
        "$": lambda: random_string(string.ascii_uppercase + string.digits, 18, 32),
        "?": lambda: _fill_template(
            rng.choice("~^%") + random_string(_COMPOUND_PARTS, 1, 4), rng
        ),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )
