"""Templates for synthetic PII and hard negatives, used to train a model without labelled text.

Nothing here describes a real person. In a template, `#` is a digit, `^` an upper-case letter and
`~` a hexadecimal digit. A name in braces is filled from `SLOT_VALUES`, or with a corpus word, random
letters or a generated card number.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from holdfast.llm.pii.rules import passes_luhn

SLOT_VALUES = {
    "given": "Alice Ana Anna Carlos Carmen Claire Daniel David Elena Emily Emma Hans James Jane "
    "Jean John José Juan Julia Laura Lucas Luis Maria Marie Mary Michael Olivia Paul Peter Pierre "
    "Robert Sarah Sophie Stefan Susan Thomas Wei William",
    "family": "Bernard Brown Chen Davis Dubois Fischer García Johnson Jones López Martin Martínez "
    "Miller Moreau Müller Rodríguez Schmidt Smith Taylor Weber Williams Wilson",
    "road": "Street St Avenue Ave Road Rd Lane Drive Boulevard Way Court",
    "month": "January February March April May June July August September October "
    "November December",
    "place": "North South East West New United General National Public Central Royal Open Grand",
    "thing": "License Commons Union University Bank Park Museum Foundation Source Times City Cup",
    "han_family": "王 李 张 刘 陈 杨 黄 赵 吴 周",
    "han_given": "伟 芳 娜 敏 静 强 磊 军 洋 勇 明 华 丽 杰 小 建",
    "arabic": "محمد أحمد علي حسن خالد عمر يوسف فاطمة مريم سارة ليلى إبراهيم",
}
# Maps each PII kind to its (prefixes, value formats). Alternatives are separated by `|`.
PII_TEMPLATES = {
    "email": (
        "||Email:|write to|contact",
        "{word}.{word}@{word}.com|{word}##@{word}.example.org",
    ),
    "ip": (
        "||IP|host|login from",
        "1##.##.#.1##|##.1##.1##.#|2~~~:~~~:~~~~:~:~~~:~~~~:~~:~~~~",
    ),
    "card": ("||card|card number|Visa", "{card}|{spaced_card}|{dashed_card}"),
    "phone": (
        "||call|call me at|Phone:|Tel.|phone|Telefon|téléphone|teléfono",
        "+1 (###) ###-####|+## ### #######|+## # ## ## ## ##|+###########|(###) ###-####"
        "|###-###-####|###.###.####|0# ## ## ## ##",
    ),
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Dear|Herr|Frau|Madame|Monsieur|Señor|Señora|my name is|Name:"
        "|signed by|contact",
        "{given} {family}|{given} {Word}|{Word} {family}|{Word} {Word}|{family}|{Word}"
        "|{given} ^. {family}",
    ),
    "address": (
        "||lives at|Address:|ship to",
        "### {Word} {road}|## {family} {road}|#### {place} {Word} {road}|{Word}straße ##"
        "|## rue {Word}|## rue de la {Word}|Calle {Word} ##|# {Word} {road}, {Word}, ^^ #####",
    ),
    "birth_date": (
        "born on|born|DOB:|date of birth|Date of birth:|geboren am|né le|nacido el",
        "19##-0#-1#|0#/1#/19##|1#.0#.19##|{month} 1#, 19##|# {month} 19##|2# {month} 19##",
    ),
    "national_id": ("|SSN|SSN:|social security number", "###-##-####"),
    "iban": (
        "||IBAN|IBAN:|account",
        "^^## #### #### #### #### ##|^^####################|^^## ^^^^ #### #### #### ##"
        "|^^##^^^^##############|^^## #### #### #### #### ####",
    ),
}
# Full names in these formats are recognisable without a prefix.
UNPREFIXED_NAMES = ("", "{given} {family}|{given} {Word}")
# Lower-case names and addresses can only be identified by their prefix and their own words.
LOWER_CASE_NAMES = (
    "mr.|mrs.|ms.|dr.|dear|herr|frau|madame|monsieur|señor|señora|name:|signed by|contact",
    "{given_lower} {family_lower}|{given_lower} {coined}|{coined} {family_lower}",
)
INTRODUCED_NAMES = (
    "my name is",
    "{given_lower} {family_lower}|{given_lower} {coined}|{coined} {coined}",
)
CHINESE_NAMES = (
    "我叫|我的名字是|姓名:|联系人:",
    "{han_family}{han_given}|{han_family}{han_given}{han_given}",
)
ARABIC_NAMES = ("اسمي|السيد|السيدة", "{arabic} {arabic}")
LOWER_CASE_ADDRESSES = (
    "lives at|address:|ship to",
    "## {word} {road_lower}|### {coined} {road_lower}|## {family_lower} {road_lower}",
)
LOWER_CASE_PROSE = (
    "dear|contact|name|name:|is|it is|by|signed by|at|lives at|to|ship to|address:|at ##|###",
    "{word} {word}|{coined} {coined}|the {coined}|us {coined}",
)
CASELESS_PROSE = (
    "",
    "{han_text}|{han_text}，{han_text}。|{han_text} {han_text}|{arabic_text}"
    "|{arabic_text} {arabic_text}|{arabic_text} {arabic_text} {arabic_text} {arabic_text}",
)
# Hard negatives: capitalised words that start a sentence or title, even after name-like prefixes.
SENTENCE_STARTS = (
    "by|is|by.|is.|at.|to.|name.|contact.|{word}.|{word}:|{Word}.",
    "{Word}|{Word}|{Word} {Word}|{Word} {word} {Word}|{stutter}",
)
NON_PII_TEMPLATES = (
    "||||||on|at|since|in|the|of|le|el|am|order|version|page|ISBN|invoice|number|see|Date:|token",
    "#|##|###|19##|20##|#####|######|########|##########|#.#|#.##.#|##.##|#,###|##:##|##:##:##|#.#."
    "|20##-0#-1#|19##-0#-1#|0#/1#/20##|1#.0#.19##|{month} 1#, 20##|# {month} 19##|2# {month} 20##"
    "|19##-20##|## ## ##|978-#-##-######-#|9##.3##.#.##|{no_card}|{no_card}|{spaced_no_card}"
    "|~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~|{Word} ##|## {Word}|## {Word} {Word}|{place} {Word}"
    "|{Word}|{Word} {Word}|{Word} {Word}|{Word} {Word} {Word}|{place} {place} {thing}|^^^ {thing}"
    "|{Word} {thing}|^^-####|^^ ^^-^^ #.#|^. {Word}|{Word} ^. {Word}",
)

_SLOT_PATTERN = re.compile(r"\{(\w+)\}|[#^~]")
_ALPHABETS = {"#": string.digits, "^": string.ascii_uppercase, "~": "0123456789abcdef"}
_SCRIPTS = {"han_text": range(0x4E00, 0x9FA6), "arabic_text": range(0x0627, 0x063B)}
_CARD_SEPARATORS = {"spaced": " ", "dashed": "-"}


def _generate_card_number(slot: str, rng: Random) -> str:
    payload = "".join(rng.choices(string.digits, k=15))
    is_valid = "no_" not in slot
    number = rng.choice(
        [
            payload + digit
            for digit in string.digits
            if passes_luhn(payload + digit) == is_valid
        ]
    )
    return _CARD_SEPARATORS.get(slot.partition("_")[0], "").join(
        re.findall("....", number)
    )


def generate_phrase(
    template: tuple[str, str], words: Sequence[str], rng: Random
) -> tuple[str, str]:
    """Generate a random (prefix, value) pair from a template. A non-empty prefix ends in a space."""

    def fill_slot(slot: re.Match) -> str:
        if slot[1] is None:
            return rng.choice(_ALPHABETS[slot[0]])
        if slot[1] in SLOT_VALUES:
            return rng.choice(SLOT_VALUES[slot[1]].split())
        if slot[1].endswith("_lower"):
            return rng.choice(
                SLOT_VALUES[slot[1].removesuffix("_lower")].split()
            ).lower()
        if slot[1] in _SCRIPTS:
            return "".join(
                map(chr, rng.choices(_SCRIPTS[slot[1]], k=rng.randint(2, 7)))
            )
        if slot[1] == "coined":
            return "".join(rng.choices("aeioubdlmnrst", k=rng.randint(6, 9)))
        if slot[1].endswith("card"):
            return _generate_card_number(slot[1], rng)
        word = rng.choice(words)
        repeats = rng.randint(2, 5) if slot[1] == "stutter" else 1
        return word if slot[1] == "word" else " ".join([word.capitalize()] * repeats)

    prefix, value = (
        _SLOT_PATTERN.sub(fill_slot, rng.choice(options.split("|")))
        for options in template
    )
    return prefix and f"{prefix} ", value
