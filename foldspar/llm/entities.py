"""PII detection: match addresses and numbers by format, and person names by titles and a name model."""

import ipaddress
import unicodedata
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import regex

from foldspar.llm.names import CAPITALISED, NAME_CONNECTOR, NameModel

# Common given names by script and gender. Used both to detect person names and as first-choice surrogates.
NAMES = {
    (
        "latin",
        "female",
    ): "alice anna camille carmen claire elena emily emma jane julia laura lucia maria marie mary "
    "olivia sarah sofia sophie susan",
    (
        "latin",
        "male",
    ): "carlos daniel david george hans james javier jean john jose juan lukas michael paul peter "
    "pierre richard robert thomas william",
    ("cyrillic", "female"): "анна дарья елена ирина мария наталья ольга татьяна",
    ("cyrillic", "male"): "александр алексей андрей дмитрий иван михаил павел сергей",
    ("greek", "female"): "άννα ειρήνη ελένη κατερίνα μαρία σοφία",
    ("greek", "male"): "γιάννης γιώργος δημήτρης κώστας νίκος πέτρος",
}
GIVEN_NAMES = {
    name: gender for (_, gender), names in NAMES.items() for name in names.split()
}

# Honorifics, mapped to the gender they imply.
_TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа Κυρία".split(), "female"
    ),
    **dict.fromkeys("Mr Herr Monsieur Sr Señor Господин Κύριος".split(), "male"),
    **dict.fromkeys("Dr Prof".split(), "unknown"),
}

# Group 1 is the span to replace. Top-level domains and country codes are not identifying, so they are preserved.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_BEFORE = r"(?<!\w|[0-9][.-])"
_AFTER = r"(?!\w|[.-][0-9])"
_EMAIL = regex.compile(r"(?<![\w.%+-])([\w.%+-]++@[\w-]++(?:\.[\w-]++)*)\.\p{L}{2,}\b")
_NUMBER_PATTERNS = [
    (kind, regex.compile(_BEFORE + pattern + _AFTER))
    for kind, pattern in [
        ("ipv4", rf"({_OCTET}(?:\.{_OCTET}){{3}})"),
        ("ipv6", r"([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})"),
        ("iban", r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"),
        (
            "card",
            r"([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
        ),
        ("ssn", r"([0-9]{3}-[0-9]{2}-[0-9]{4})"),
        (
            "phone",
            r"(?:\+?1[ .-]?)?((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})",
        ),
        (
            "phone",
            r"\+(?:[17]|[0-9]{2,3}(?=[ .-])|[0-9]{2})((?:[ .-]?\(?[0-9]\)?){7,12})",
        ),
        ("phone", r"([2-9](?!00)[0-9]{2}-[0-9]{4})"),
    ]
]

# Street types and their address formats. Group 2 is nested in group 1 and is preserved.
_HOUSE = r"[1-9][0-9]{0,4}"
_STREET = r"\p{Lu}\p{Ll}{1,30}(?:[ -]\p{Lu}\p{Ll}{1,30}){0,2}"
_ADDRESS_PATTERNS = [
    (
        street_types.split(),
        regex.compile(_BEFORE + pattern + _AFTER, way=street_types.split()),
    )
    for street_types, pattern in [
        (
            "Street St Avenue Ave Road Rd Boulevard Blvd Lane",
            rf"({_HOUSE} {_STREET}) \L<way>",
        ),
        (
            "rue avenue boulevard chemin",
            rf"({_HOUSE},? (\L<way>(?: de la| des?| du)?) {_STREET})",
        ),
        ("straße strasse gasse allee", rf"({_STREET}(\L<way>) {_HOUSE})"),
        (
            "Calle calle Avenida avenida Viale Rua улица ул.",
            rf"\L<way>(?: de| del)? ({_STREET},? {_HOUSE})",
        ),
    ]
]

_DIGIT = regex.compile(r"[0-9]")
_NEXT_NAMES = regex.compile(rf"(?:{NAME_CONNECTOR}({CAPITALISED.pattern})){{1,2}}")
_INITIALS_BEFORE = regex.compile(r"(?r)\b(?:(\p{Lu})\. ?){1,3}")

# Suffixes used to infer the gender of unlisted names.
_FEMALE_ENDING = regex.compile(r"(?:a|ie|ine|elle|ette|ko|[аяαηάή]|ου)$")
_MALE_ENDING = regex.compile(r"(?:[bdfgkmoprv]|us|os|as|[бвгдйклмнрстς])$")


class Mention(NamedTuple):
    """An entity mention at ``start:end``, where ``inner`` is the span to replace.

    ``value`` is the normalised form of the entity. ``shape`` holds the properties a surrogate must preserve, such
    as length, script or gender, without leaking the value.
    """

    start: int
    end: int
    inner: tuple[int, int]
    kind: str
    value: str
    shape: str


def script_of(letter: str) -> str:
    """Return the first word of a character's Unicode name, such as latin, cyrillic or cjk."""
    return unicodedata.name(letter, "latin").split()[0].lower()


def letter_class(letter: str) -> str:
    """Return a letter's script and Unicode block offset, from which its alphabet can be enumerated."""
    return f"{script_of(letter)}:{ord(letter) & ~0x7F:x}"


def _symbol_class(symbol: str) -> str:
    if symbol.isalpha() or "VOWEL SIGN" in unicodedata.name(symbol, ""):
        return letter_class(symbol) + ("" if symbol.isalpha() else ":sign")
    return "digit" if symbol.isdigit() else symbol


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(symbol, 36)) for symbol in account[4:] + account[:4])) % 97
    )


def find_mentions(
    text: str, model: NameModel, given_names: Mapping[str, str] = GIVEN_NAMES
) -> list[Mention]:
    """Return all mentions in text order, resolving overlaps by earliest start, then longest span."""
    has_digit = _DIGIT.search(text)
    patterns = [("email", _EMAIL)] * ("@" in text) + (
        _NUMBER_PATTERNS if has_digit else []
    )
    candidates = [
        Mention(*match.span(), match.span(1), kind, *parsed)
        for kind, pattern in patterns
        for match in pattern.finditer(text)
        if (parsed := _parse_value_and_shape(kind, match[1].lower()))
    ]
    candidates += _find_address_mentions(text) if has_digit else []
    mentions: list[Mention] = []
    for mention in sorted(
        [*candidates, *_find_person_mentions(text, model, given_names)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _parse_value_and_shape(kind: str, raw_value: str) -> tuple[str, str] | None:
    """Return a match's normalised value and shape, or None if it fails checksum or format validation."""
    normalised = "".join(filter(str.isalnum, raw_value))
    if kind == "email":
        return raw_value, " ".join(map(_symbol_class, raw_value))
    if kind == "ipv4":
        return raw_value, _DIGIT.sub("9", raw_value)
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(raw_value)
        except ValueError:
            return None
        return raw_value, " ".join(
            "hex" if symbol.isalnum() else symbol for symbol in raw_value
        )
    if kind == "iban":
        shape = " ".join([*normalised[:2], *map(_symbol_class, normalised[2:])])
        return (normalised, shape) if iban_remainder(normalised) == 1 else None
    if kind == "card":
        # A mistyped 16-digit number is still sensitive. The first digit only identifies the card network.
        is_plausible = len(normalised) == 16 or (
            normalised[0] in "3456" and luhn_remainder(normalised) == 0
        )
        return (
            (normalised, normalised[0] + " digit" * (len(normalised) - 1))
            if is_plausible
            else None
        )
    return normalised, " ".join(["digit"] * len(normalised))


def _find_address_mentions(text: str) -> Iterator[Mention]:
    """Yield street addresses. The shape alternates consonants and vowels so that surrogates are pronounceable."""
    for street_types, pattern in _ADDRESS_PATTERNS:
        for match in (
            pattern.finditer(text)
            if any(street_type in text for street_type in street_types)
            else ()
        ):
            preserved_positions = range(*match.span(2)) if pattern.groups > 1 else ()
            shape = []
            positions = [pos for pos in range(*match.span(1)) if text[pos].isalnum()]
            for pos in positions:
                if pos in preserved_positions:
                    shape.append(text[pos])
                elif text[pos].isdigit():
                    shape.append("digit" if "nonzero" in shape else "nonzero")
                else:
                    shape.append(
                        f"{letter_class(text[pos].lower()[0])}:{'vowel' if len(shape) % 2 else 'consonant'}"
                    )
            value = "".join(text[pos] for pos in positions).lower()
            yield Mention(
                *match.span(), match.span(1), "address", value, " ".join(shape)
            )


def _find_full_names(
    text: str, model: NameModel, given_names: Mapping[str, str]
) -> list[tuple[list[str], str]]:
    """Return the lowercased words of each full name, with the gender implied by its preceding title."""
    next_start, title_genders = dict(model.names_in(text)), {}
    cues = {
        word
        for word in set(CAPITALISED.findall(text))
        if word in _TITLES or word.lower() in given_names
    }
    for cue in (
        (word for word in CAPITALISED.finditer(text) if word[0] in cues) if cues else ()
    ):
        is_title = cue[0] in _TITLES
        next_names = _NEXT_NAMES.match(
            text, cue.end() + (is_title and text.startswith(".", cue.end()))
        )
        if next_names and next_names.captures(1)[0] not in (cue[0], *_TITLES):
            starts = (
                next_names.starts(1)
                if is_title
                else [cue.start(), next_names.starts(1)[0]]
            )
            next_start |= zip(starts, starts[1:])
            title_genders |= {starts[0]: _TITLES[cue[0]]} if is_title else {}

    def iter_name_words(start: int | None) -> Iterator[str]:
        while (
            start is not None
            and (word := CAPITALISED.match(text, start)[0]) not in _TITLES
        ):
            yield word.lower()
            start = next_start.get(start)

    name_starts = sorted(next_start.keys() - next_start.values() | title_genders.keys())
    return [
        (words, title_genders.get(start, "unknown"))
        for start in name_starts
        if (words := list(iter_name_words(start)))
    ]


def _find_person_mentions(
    text: str, model: NameModel, given_names: Mapping[str, str]
) -> Iterator[Mention]:
    """Yield every capitalised occurrence of a word detected as part of a name, plus any preceding initials."""
    shapes: dict[str, str] = {}
    for names, title_gender in _find_full_names(text, model, given_names):
        for name in names:
            is_family = name == names[-1] and name not in given_names
            suffix_gender = (
                "female"
                if _FEMALE_ENDING.search(name)
                else "male" if _MALE_ENDING.search(name) else None
            )
            gender = given_names.get(name) or suffix_gender or title_gender
            # Latin-script family names are treated as ungendered, so a couple still shares one after replacement.
            gender = (
                "unknown" if is_family and script_of(name[0]) == "latin" else gender
            )
            shapes.setdefault(
                name,
                f"{'family' if is_family else 'given'} {letter_class(name[0])} {gender}",
            )
    for word in CAPITALISED.finditer(text) if shapes else ():
        if shape := shapes.get(word[0].lower()):
            yield Mention(*word.span(), word.span(), "name", word[0].lower(), shape)
            initials = _INITIALS_BEFORE.match(text, endpos=word.start())
            for span in initials.spans(1) if initials else ():
                letter = text[span[0]].lower()[0]
                yield Mention(*span, span, "initial", letter, letter_class(letter))
