"""Made-up sentences with and without personal data, for users who have labelled none.

Every number, address and key is drawn at random. Values of one shape appear both after words that
announce personal data and after words that announce something harmless, so that a model has to
learn from context as well as from format.
"""

import random
import string
from collections.abc import Iterator
from typing import NamedTuple


class _ValueFamily(NamedTuple):
    """Context cues and value templates for one PII kind.

    `evident` values are PII even without a cue, `ambiguous` values are PII only after a cue, and
    `harmless` values are never PII.
    """

    cues: tuple[str, ...]
    evident: tuple[str, ...]
    ambiguous: tuple[str, ...]
    harmless: tuple[str, ...] = ()


# Each placeholder in a template is replaced by a random character. Other characters are literals.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "&": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}

_VALUE_FAMILIES = (
    _ValueFamily(
        cues=("email", "mail me:", "contact", "write to"),
        evident=(
            "&&&&& [at] &&&&&& [dot] com",
            "&&&.&&&&(at)&&&&&.org",
            "&&&&## at &&&&&&& dot net",
            "&&&&&&&[at]&&&&[dot]co[dot]uk",
        ),
        ambiguous=(),
    ),
    _ValueFamily(
        cues=("IP", "client address", "host", "logged in from ip"),
        evident=(
            "2001:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%",
            "fe80::%%%%:%%%:%%%%:%%%%",
            "2a02:%%%%::%%",
        ),
        ambiguous=("%%:%%:%%:%%:%%:%%",),
        harmless=("1#:3#:5#", "#:2#:4#", "##:##:##:##"),
    ),
    _ValueFamily(
        cues=(
            "card",
            "Visa",
            "credit card number:",
            "paid with Mastercard",
            "Karte",
            "tarjeta",
        ),
        evident=(
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ),
        ambiguous=("#" * 15,),
    ),
    _ValueFamily(
        cues=(
            "call",
            "Tel.",
            "phone:",
            "my mobile is",
            "fax",
            "Telefon",
            "téléphone :",
        ),
        evident=(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
        ambiguous=("#" * 10, "#" * 11, "###-####", "0###/#######", "### ### ###"),
        harmless=(
            "20##-0#-1#",
            "1#.0#.19##",
            "19##-20##",
            "0#/2#/20##",
            "##.###.###",
            "###.#####",
        ),
    ),
    _ValueFamily(
        cues=("SSN", "social security number", "tax id:", "passport no."),
        evident=("###-##-####",),
        ambiguous=("#" * 9, "### ## ####"),
    ),
    _ValueFamily(
        cues=("IBAN", "bank account", "transfer to account"),
        evident=(
            "DE" + "#" * 20,
            "GB## ^^^^ #### #### #### ##",
            "FR## #### #### #### #### #### ###",
        ),
        ambiguous=("^^##^^^^##########",),
        harmless=("^^##^^##^^##",),
    ),
    _ValueFamily(
        cues=('token = "', "password:", "API_KEY=", 'secret: "', "Bearer", 'TOKEN = "'),
        evident=("sk_" + "*" * 32, "^^^^" + "^#" * 8, "&&&_" + "*" * 36, "*" * 44),
        ambiguous=(
            "%" * 40,
            "%" * 32,
            "%" * 64,
            "^#" * 20,
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        ),
        harmless=("&&&&&-&&&-&&&&&&-20##", "&&&&&&&_&&&&&&_v#", "^&&&&&^&&&&&&&^&&&#"),
    ),
)

_NON_PII_CUES = (
    "order",
    "order number",
    "invoice no.",
    "tracking code:",
    "serial",
    "ISBN",
    "part number",
    "commit",
    "checksum:",
    "sha256",
    "build",
    "ticket #",
)
_UNITS = (" km", " bytes", " EUR", " people", " views")
_FILLER_WORDS = "and as but for here in is it now of on our see that the then this to was we with".split()


def generate_example_sentences(
    per_shape: int = 24, seed: int = 0
) -> list[tuple[str, int, int]]:
    """Sentences with the start and end of their personal data, which are equal if there is none."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(_FILLER_WORDS, k=rng.randint(0, 6)))

    examples = []
    for cues, template, suffixes, is_pii in _iter_cases():
        for _ in range(per_shape):
            value = "".join(
                rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in template
            )
            prefix = f"{generate_filler()} {rng.choice(cues)}".strip()
            prefix += "" if prefix.endswith(('"', "=", "#")) else " "
            text = f"{prefix}{value}{rng.choice(suffixes)} {generate_filler()}"
            examples.append((text, len(prefix), len(prefix) + len(value) * is_pii))
    return examples


def _iter_cases() -> Iterator[tuple[tuple[str, ...], str, tuple[str, ...], bool]]:
    """Yield `(cues, template, suffixes, is_pii)` for each type of example."""
    punctuation = ("", "", ".", ",", '"')
    for family in _VALUE_FAMILIES:
        for template in family.evident + family.ambiguous:
            yield family.cues, template, punctuation, True
            yield ("",), template, punctuation, template in family.evident
            if "at" not in template:
                yield _NON_PII_CUES, template, punctuation, False
        for template in family.ambiguous + family.harmless:
            yield ("",), template, _UNITS, False
        for template in family.harmless:
            yield ("", *family.cues), template, punctuation, False
