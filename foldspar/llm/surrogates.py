"""Format-preserving surrogate values for entities. Values of each format are indexed so they can be allocated."""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Callable, Sequence

from foldspar.llm.entities import NAMES, iban_remainder, luhn_remainder, script_of

# Consonants and vowels per script, used to generate pronounceable names.
_CONSONANTS_AND_VOWELS = {
    "latin": ("bdfgklmnprstv", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδκλμνπρτφχ", "αειο"),
}

# Modern alphabets for scripts whose Unicode block also contains archaic letters or those of other languages.
_ALPHABETS = {
    "latin": string.ascii_lowercase,
    "cyrillic": "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "greek": "αβγδεζηθικλμνξοπρστυφχψω",
}

_SYMBOLS = {
    "digit": string.digits,
    "nonzero": string.digits[1:],
    "hex": string.digits + "abcdef",
}

# Length of generated names in all other scripts.
_NAME_LETTERS = 6

# Suffixes for generated names, as (female, male).
_ENDINGS = {
    ("given", "latin"): ("na", "ro"),
    ("given", "cyrillic"): ("на", "слав"),
    ("given", "greek"): ("νία", "νός"),
    ("family", "latin"): ("ner", "ner"),
    ("family", "cyrillic"): ("нова", "нов"),
    ("family", "greek"): ("πούλου", "πούλος"),
}

Choose = Callable[[Sequence], object]


def entity_digest(secret: bytes, kind: str, value: str) -> bytes:
    """Return the HMAC that replaces a value in storage and shuffles. Guesses cannot be verified without the secret."""
    return hmac.digest(secret, f"{kind}:{value}".encode(), "sha256")[:16]


def generate_surrogate(kind: str, shape: str, digest: bytes, attempt: int) -> str:
    """Return an entity's candidate surrogate for this attempt. Given names first try a real name of the same gender."""
    index = int.from_bytes(
        hashlib.shake_256(digest + f"{shape}:{attempt}".encode()).digest(
            16 + len(shape)
        )
    )
    if kind == "name" and attempt == 0:
        name_part, symbol_class, gender = shape.split()
        if name_part == "given" and (
            real_names := NAMES.get(
                (symbol_class.partition(":")[0], gender), ""
            ).split()
        ):
            return real_names[index % len(real_names)]
    return surrogate_at_index(kind, shape, index)[0]


def surrogate_at_index(
    kind: str, shape: str, index: int, extra_length: int = 0
) -> tuple[str, int]:
    """Return the value at ``index`` and the cycle length of a format with ``extra_length`` more symbols or syllables."""
    domain_size = 1

    def choose(options: Sequence) -> object:
        nonlocal domain_size
        domain_size *= len(options)
        return options[index % domain_size * len(options) // domain_size]

    return _generate_value(choose, kind, shape, extra_length), domain_size


def _symbols_for_class(name: str) -> str:
    """Return the characters of a symbol class used in a shape. Alphabets are built lazily from Unicode data."""
    if name not in _SYMBOLS:
        script, block, *role = name.split(":")
        candidates = [
            chr(code)
            for code in range(max(int(block, 16) - 128, 0), int(block, 16) + 128)
        ]
        in_script = [
            char
            for char in candidates
            if script_of(char) == script and not unicodedata.decomposition(char)
        ]
        if role == ["sign"]:
            chars = [
                char for char in in_script if "VOWEL SIGN" in unicodedata.name(char, "")
            ]
        elif script in _CONSONANTS_AND_VOWELS and role:
            chars = _CONSONANTS_AND_VOWELS[script][role == ["vowel"]]
        else:
            chars = _ALPHABETS.get(script) or [
                char for char in in_script if unicodedata.category(char) in ("Ll", "Lo")
            ]
        _SYMBOLS[name] = "".join(chars) if len(chars) > 1 else string.ascii_lowercase
    return _SYMBOLS[name]


def _generate_value(choose: Choose, kind: str, shape: str, extra_length: int) -> str:
    if kind == "name":
        return _generate_name(choose, *shape.split(), extra_length)
    if kind == "ipv4":
        by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
        return ".".join(
            str(choose(range(256) if extra_length else by_width[len(octet)]))
            for octet in shape.split(".")
        )
    classes = shape.split()
    classes += [
        next((name for name in reversed(classes) if len(name) > 1), "digit")
    ] * extra_length
    value = "".join(
        name if len(name) == 1 else choose(_symbols_for_class(name)) for name in classes
    )
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(value[:-1] + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    return value


def _generate_name(
    choose: Choose, name_part: str, symbol_class: str, gender: str, extra_length: int
) -> str:
    script = symbol_class.partition(":")[0]
    if script not in _CONSONANTS_AND_VOWELS:
        return "".join(
            choose(_symbols_for_class(symbol_class))
            for _ in range(_NAME_LETTERS + extra_length)
        )
    gender = gender if gender in ("female", "male") else choose(["female", "male"])
    stem = "".join(
        choose(letters)
        for _ in range(2 + extra_length)
        for letters in _CONSONANTS_AND_VOWELS[script]
    )
    return stem + _ENDINGS[name_part, script][gender == "male"]


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators and letter case of the original mention to a surrogate."""
    if kind in ("address", "card", "iban", "phone", "ssn"):
        symbols = iter(surrogate)
        surrogate = "".join(
            [next(symbols) if char.isalnum() else char for char in original]
        ) + "".join(symbols)
    if original.isupper():
        return surrogate.upper()
    if kind == "name":
        return surrogate.capitalize()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, original.ljust(len(surrogate)))
    )
