"""Personal data in texts: exact patterns, and a learnt model for other spellings of them."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrow import of_texts
from .semi_markov import Segment, best_segments, fit
from .spans import SPANS, in_order

KINDS = ["email", "ip", "card", "phone"]
# The longest entities looked for: an address with seven words and six marks such as [dot] between them,
# and a number in seven groups, one more than French phone numbers with their country have.
MOST_TOKENS = 25
MOST_GROUPS = 7
NEAR = 40

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_AT = re.compile(r"[(\[{]\s?at\s?[)\]}]", re.IGNORECASE)
_CLUE = re.compile(r"[0-9]|[(\[{]\s?at\s?[)\]}]", re.IGNORECASE)
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")

# Words that announce a kind of personal data.
CUES = {
    "tel": "phone", "phone": "phone", "telephone": "phone", "call": "phone", "fax": "phone", "mobile": "phone", "telefon": "phone", "teléfono": "phone",
    "tél": "phone", "téléphone": "phone", "móvil": "phone", "handy": "phone", "portable": "phone", "anruf": "phone", "appelez": "phone", "llame": "phone", "ring": "phone",
    "card": "card", "visa": "card", "mastercard": "card", "karte": "card", "carte": "card", "tarjeta": "card",
    "ip": "ip", "host": "ip", "server": "ip", "address": "ip",
    "mail": "email", "email": "email", "contact": "email", "write": "email",
}


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: spans of email addresses, IP addresses, cards and phones.

    Spans with ``base`` set match an exact pattern. The others come from a semi-Markov conditional
    random field that chooses boundaries and kinds together between them, such as a phone number
    without its country or an address with its at sign spelt out. Null and empty texts have none. A
    column named ``personal_data`` is replaced, other columns stay.
    """
    weights = trained()

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        return pa.array([spans_of(text or "", weights) for text in texts.to_pylist()], spans)

    return of_texts(docs).withColumn("personal_data", scan("text"))


def spans_of(text: str, weights: dict[str, float]) -> list[dict]:
    base = [(kind, start, end, True) for kind, start, end in exact_spans(text)]
    return in_order(base + [(kind, start, end, False) for kind, start, end in _learnt(text, base, weights)], KINDS)


def exact_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Matches of the exact patterns, in time proportional to the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m.groups()):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()


def _luhn(digits: str) -> bool:
    turned = [int(x) for x in reversed(digits)]
    return sum(turned[::2] + [sum(divmod(2 * x, 10)) for x in turned[1::2]]) % 10 == 0


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and spelt-out at signs that can hold an entity."""
    start = end = -1
    clues = groups = 0
    for m in _CLUE.finditer(text):
        if start >= 0 and m.start() - end > NEAR:
            if clues >= 7 or groups >= 4:
                yield max(0, start - NEAR), end + NEAR
            start, clues, groups = -1, 0, 0
        start = m.start() if start < 0 else start
        groups += m.start() != end
        end, clues = m.end(), clues + (1 if m.end() - m.start() == 1 else 7)
    if clues >= 7 or groups >= 4:
        yield max(0, start - NEAR), end + NEAR


def _number_kinds(digits: int, groups: int) -> list[str]:
    """What so many digits can be: IP addresses have four at least, one in each group, others seven."""
    return KINDS[1:] if digits >= 7 else ["ip"] if groups == 4 else []


def _candidates(text: str, tokens: list[re.Match], taken: list[tuple[int, int]]) -> list[Segment]:
    """Segments of at most ``MOST_TOKENS`` tokens that hold enough digits, or an at sign in letters."""
    found, free, k = [], [], 0
    for token in tokens:
        while k < len(taken) and taken[k][1] <= token.start():
            k += 1
        free.append(k == len(taken) or token.end() <= taken[k][0])
    for i, first in enumerate(tokens):
        if not free[i] or not (first[0].isalnum() or first[0] in "+("):
            continue
        digits = groups = 0
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            last = tokens[j]
            if not free[j] or "\n" in text[tokens[max(i, j - 1)].start() : last.start()]:
                break
            if last[0].isdigit():
                digits, groups = digits + len(last[0]), groups + 1
            if (digits > 19 or groups > MOST_GROUPS) and not _AT.search(text, first.start(), last.end()):
                break
            if not last[0].isalnum():
                continue
            inner = text[first.start() : last.end()]
            if m := _AT.search(inner):
                if m.start() and m.end() < len(inner) and first[0].isalnum():
                    found.append(Segment(i, j + 1, "email", _email_features(text, inner, first.start(), last.end())))
            elif (kinds := _number_kinds(digits, groups)) and inner.isascii() and not re.search("[A-Za-z]", inner):
                features = _number_features(text, inner, first.start(), last.end())
                found += [Segment(i, j + 1, kind, features) for kind in kinds]
    return found


def _around(text: str, start: int, end: int) -> list[str]:
    """Announcing words just before, and signs that the passage belongs to a longer one."""
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start].lower())[-3:]
    found = [f"cue {CUES[x]}" for x in before if x in CUES] or ["no cue"]
    if re.search(r"[\w.,:/#$€@(-]\Z", text[max(0, start - 1) : start]):
        found.append("glued before")
    if re.match(r"\w|[.,:/@-]\w|\)", text[end : end + 2]):
        found.append("glued after")
    return found


def _number_features(text: str, inner: str, start: int, end: int) -> tuple[str, ...]:
    groups = re.findall("[0-9]+", inner)
    digits = "".join(groups)
    found = ["any", f"digits {len(digits)}", f"groups {' '.join(str(len(x)) for x in groups[:6])}", f"marks {''.join(sorted(set(_NOT_DIGIT.findall(inner))))}"]
    found.append("check digit" if len(digits) >= 12 and _luhn(digits) else "no check digit")
    found.append("four bytes" if len(groups) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in groups) else "not bytes")
    return (*found, *_around(text, start, end))


def _email_features(text: str, inner: str, start: int, end: int) -> tuple[str, ...]:
    name, _, host = (x.strip() for x in _AT.sub("@", inner, count=1).partition("@"))
    name, host = (re.sub(r"\s?[(\[{]\s?dot\s?[)\]}]\s?", ".", x, flags=re.IGNORECASE) for x in (name, host))
    found = ["any", f"spaces before {min(2, len(name.split()) - 1)}", f"spaces after {min(2, len(host.split()) - 1)}", f"dots {min(3, host.count('.'))}"]
    found.append("domain" if re.fullmatch(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", host) else "no domain")
    found.append("name" if re.fullmatch(r"[A-Za-z0-9._%+-]+", name) else "no name")
    return (*found, *_around(text, start, end))


def _learnt(text: str, base: list[tuple], weights: dict[str, float]) -> Iterator[tuple[str, int, int]]:
    taken: list[tuple[int, int]] = []
    for _, start, end, _ in sorted(base, key=lambda x: x[1]):
        if taken and start < taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    for start, end in _regions(text):
        near = taken[max(0, bisect_left(taken, (start, 0)) - 1) : bisect_left(taken, (end, 0))]
        tokens = list(_TOKEN.finditer(text, start, end))
        for segment in best_segments(len(tokens), _candidates(text, tokens, near), weights):
            yield segment.kind, tokens[segment.first].start(), tokens[segment.last - 1].end()


def examples(count: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up sentences with the spans of personal data in them, and numbers that are none."""
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choice(string.digits) for _ in range(n))

    def word() -> str:
        return "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.randint(2, 9)))

    def card() -> str:
        number = "4" + digits(14)
        number += next(x for x in string.digits if _luhn(number + x))
        return rng.choice("./").join(number[k : k + 4] for k in range(0, 16, 4))

    def email() -> str:
        at, dot = rng.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" [at] ", "."), (" {at} ", "."), ("(at)", ".")])
        return f"{rng.choice([word(), f'{word()}.{word()}', f'{word()}{dot}{word()}', word() + digits(2)])}{at}{dot.join([word(), *([word()] if rng.random() < 0.4 else []), rng.choice(['com', 'org', 'net', 'de', 'fr'])])}"

    def phone() -> str:
        a, b, c = rng.choice("23456789") + digits(2), digits(3), digits(4)
        if rng.random() < 0.4:
            return rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"({a}) {b} {c}"])
        # National numbers begin with 0 in Britain, Germany and France.
        mark = rng.choice(" .-") if rng.random() < 0.4 else " "
        return rng.choice([
            mark.join([f"0{rng.randint(1, 9)}", *(digits(2) for _ in range(4))]), f"0{rng.choice('23')}{digits(1)} {digits(4)} {digits(4)}", f"(0{digits(2)}) {digits(4)} {digits(4)}",
            f"07{digits(3)} {digits(6)}", f"01{digits(3)} {digits(6)}", f"0{rng.randint(2, 9)}{digits(1)}{rng.choice(' /-')}{digits(rng.randint(6, 8))}",
            f"0{rng.randint(15, 17)}{digits(1)}{rng.choice(' /-')}{digits(rng.randint(7, 8))}", f"(0{rng.randint(2, 9)}{digits(1)}) {digits(rng.randint(6, 8))}"])

    def announced_phone() -> str:
        """Spanish numbers look like any other unless a word announces them."""
        first = rng.choice("6789") + digits(2)
        return rng.choice([f"{first} {digits(3)} {digits(3)}", f"{first} {digits(2)} {digits(2)} {digits(2)}", f"9{digits(1)} {digits(3)} {digits(2)} {digits(2)}", first + digits(6)])

    def ip() -> str:
        most = rng.choice([9, 99, 255, 255])
        return rng.choice(["[.]", " . ", "(.)"]).join(str(rng.randint(0, most)) for _ in range(4))

    def short_list() -> str:
        return rng.choice([", ", ",", "; ", "/", "-", " - ", ":", ". ", " | ", "] [", "][", ") (", " "]).join(digits(rng.randint(1, 2)) for _ in range(rng.randint(4, 6)))

    def other() -> str:
        day = f"{rng.randint(1950, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"
        return rng.choice([
            short_list(), short_list(), day, f"{day} {rng.randint(10, 23)}:{digits(2)}:{digits(2)}", f"{digits(2)}/{digits(2)}/{digits(4)} {digits(2)}:{digits(2)}", f"{digits(1)},{digits(3)},{digits(3)}.00",
            digits(rng.randint(7, 19)), f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"3.{digits(9)}", f"#{digits(8)}", f"{digits(4)}-{digits(4)}",
            f"{digits(2)}.{digits(1)}.{digits(1)}-{digits(5)}", " ".join(str(rng.randint(1, 99_999)) for _ in range(rng.randint(3, 7))), f"{word()} (at) {word()} {word()}"])

    made = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 4))), []
        for kind, make in rng.sample([("email", email), ("ip", ip), ("card", card), ("phone", phone), ("phone", announced_phone), ("", other), ("", other)], 2):
            announced = kind and (make is announced_phone or rng.random() < 0.4)
            cue = rng.choice([x for x, y in CUES.items() if y == kind]) + rng.choice([" ", ": "]) if announced else ""
            text += " " * bool(text) + cue
            entity = make()
            if kind:
                spans.append((kind, len(text), len(text) + len(entity)))
            text += entity + rng.choice(["", ".", ",", " "]) + " " + " ".join(word() for _ in range(rng.randint(1, 4)))
        made.append((text, spans))
    return made


@lru_cache(maxsize=1)
def trained(count: int = 600) -> dict[str, float]:
    """Weights of the segment model, learnt from made-up sentences, so every run has the same."""
    rows = []
    for text, spans in examples(count, seed=1):
        tokens = list(_TOKEN.finditer(text))
        first, last = {t.start(): k for k, t in enumerate(tokens)}, {t.end(): k + 1 for k, t in enumerate(tokens)}
        rows.append((len(tokens), _candidates(text, tokens, []), {(first[a], last[b], kind) for kind, a, b in spans}))
    return fit(rows)
