"""Personal data in texts: fixed rules, and further spans that boosted trees pick from candidates.

Four rules find e-mail addresses, IP addresses, card numbers and international phone numbers; their
spans always count. Generators propose whatever else may identify or authenticate someone: values
set to a password or key, phone numbers in national form, addresses written with "at" and "dot",
and account or identity numbers. They overlap and propose too much on purpose. Boosted trees judge
each candidate by its form and the words before it, and a threshold calibrated on rows kept apart
selects what is reported. The trees learn from examples that this module makes up.
"""

from __future__ import annotations

import bisect
import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tabular_lab.llm.trees import BoostedTrees, train_trees
from tabular_lab.llm.workers import prepare_workers

#: Kinds found by rule, then those that the trees select, in the order in which they are reported.
RULES = ("email", "ip", "card", "phone")
SELECTED = ("secret", "contact", "identity")
SPAN = "struct<kind:string, start:int, end:int>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match starts inside a run of digits: if the run's start fails, so does the rest of it.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_GENERATORS = {
    "secret": re.compile(r"""(?<=[=:])[ \t]*["']?([^\s"'=:,;<>]{8,})"""),
    "contact": re.compile(
        # National numbers with a leading zero, in pairs or in groups of any length, but no dates; then those without one.
        r"(?<![0-9A-Za-z+.,/-])(?!0[1-9][ ./-][0-3][0-9][ ./-](?:19|20)[0-9]{2}(?![0-9]))(\(?0[1-9](?:[ .-]?[0-9]{2}){4}(?![0-9])|\(?0[1-9][0-9]{0,4}\)?(?:(?: ?[/-] ?|[ .])[0-9]{2,9}){1,4}(?![0-9]))"
        r"|(?<![0-9+.-])([6-9][0-9]{1,2}(?:[ .-][0-9]{2,3}){3}|\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ ./-][0-9]{3,5})(?![0-9])"
        r"|(?<![A-Za-z0-9._-])([A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]{1,63})+)"
    ),
    # The last group of an account number may be short. After a space it starts with a digit then, as a currency may follow.
    "identity": re.compile(
        r"(?<![0-9A-Za-z-])([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{4}| ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})"
        r"|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9A-Za-z-])"
    ),
}
_MAY_HOLD = re.compile(r"[0-9@=:]|[(\[]at[)\]]")
_CUES = (
    re.compile(r"(?i)(pass(word|wd|phrase)?|pwd|token|secret|api.?key|access.?key|credential|auth)\W*$"),
    re.compile(r"(?i)(phone|tel|mobile|cell|call|fax|contact|mail|reach)(\W+\w+){0,2}\W*$"),
    re.compile(r"(?i)(iban|account|ssn|social security|passport|insurance|tax)\W*(\w+\W+){0,2}$"),
)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of an address, in time linear in the text."""
    floor = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        at += 1
        if start < at - 1 and (domain := _DOMAIN.match(text, at)):
            floor = at = domain.end()
            yield start, floor


def passes_luhn(digits: str) -> bool:
    odd, even = map(int, digits[-1::-2]), (2 * int(d) for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def passes_check(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    value = account.replace(" ", "")
    return value.isalnum() and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def by_rule(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the four rules, by start and then by kind."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    small = lambda part: len(part.lstrip("0")) < 4 and int(part) < 256
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    found += [("card", *m.span()) for m in _DIGITS.finditer(text) if 14 <= len(d := digits(m[0])) <= 19 and passes_luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[1], RULES.index(span[0])))


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Everything the generators propose; spans may overlap."""
    return [(kind, *m.span(m.lastindex)) for kind, pattern in _GENERATORS.items() for m in pattern.finditer(text)]


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Features of a candidate: its kind, its form and the words before it."""
    value = text[start:end]
    before = text[max(0, start - 40) : start].rstrip("\"' \t")
    n = len(value)
    share = lambda test: sum(map(test, value)) / n
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    groups = re.findall(r"[0-9]+", value)
    return [
        SELECTED.index(kind), n, share(str.isdigit), share(str.isalpha), share(str.isupper), entropy, len(groups),
        max(map(len, groups), default=0), share("0123456789abcdefABCDEF".__contains__), before.endswith("="), before.endswith(":"),
        value.lstrip("(").startswith("0"), kind == "identity" and passes_check(value),
        *(cue.search(before) is not None for cue in _CUES),
    ]


def examples(count: int = 12_000, seed: int = 11) -> list[tuple[str, bool]]:
    """Made-up texts with one candidate value each, and whether it is personal."""
    rng = random.Random(seed)
    pick = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    number = lambda *sizes: [pick("0123456789", n, n) for n in sizes]
    word = lambda: pick("aeiounrstlmd", 2, 9)
    mixed = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    digit = lambda: rng.choice("123456789")

    def national() -> str:
        """A phone number as written in its own country, in pairs or with a long last group."""
        pairs = rng.choice([" ", " ", ".", "-", ""]).join(["0" + digit(), *number(2, 2, 2, 2)])
        area = "0" + digit() + pick("0123456789", 1, 3)
        long = rng.choice([area, f"({area})"]) + rng.choice([" ", "/", "-", " / "]) + pick("0123456789", 6, 8)
        grouped = " ".join([area, *number(*rng.choice([(3, 2, 2), (2, 2, 2, 2), (4, 4), (3, 4)]))])
        return rng.choice([pairs, long, grouped, " ".join([rng.choice("6789") + pick("0123456789", 2, 2), *number(2, 2, 2)])])

    def account() -> str:
        """An account number of 15 to 31 characters, in groups of four or in one piece."""
        country, bank = pick("ABDEFGILNST", 2, 2), rng.choice(["", "", pick("ABCDEFGHIKLMNOPRSTUW", 4, 4)])
        own = bank + number(rng.choice([15, 16, 18, 20, 22, 22, 24, 27, 27, 31]) - 4 - len(bank))[0]
        value = next(v for i in range(2, 99) if passes_check(v := f"{country}{i:02}{own}"))
        # Numbers in groups are known by their form, so they may have a slip in them.
        spaced = " ".join((value[:2] + rng.choice([value[2:4], *number(2)]) + own)[i : i + 4] for i in range(0, len(value), 4))
        return rng.choice([value, spaced])

    yes = [
        lambda: rng.choice(["password=", "passwd: ", "token = ", "secret: ", "api_key=", "access_key = ", "pwd="]) + rng.choice(["", '"']) + pick(rng.choice(["0123456789abcdef", mixed]), 10, rng.choice([44, 44, 900])),
        lambda: rng.choice(["phone ", "call me at ", "tel. ", "mobile: "]) + rng.choice(["-", " ", "."]).join(number(3, 3, 4)),
        lambda: "({}) {}-{}".format(*number(3, 3, 4)),
        lambda: f"{rng.choice(['mail ', 'contact ', ''])}{word()} (at) {word()} (dot) {rng.choice(['com', 'org', 'net'])}",
        lambda: f"{rng.choice(['ssn ', 'social security number ', ''])}{'-'.join(number(3, 2, 4))}",
        lambda: rng.choice(["phone ", "call me at ", "tel. ", "mobile: ", "", ""]) + national(),
        lambda: rng.choice(["IBAN ", "account ", ""]) + account(),
    ]
    no = [
        lambda: f"{word()}{rng.choice([':', '=', ': ', ' = '])}{pick('aeiounrstlmd', 8, 16)}",
        lambda: f"{rng.choice(['see', 'page', 'url', 'src', 'href'])}{rng.choice([':', '='])}//{word()}.{word()}/{word()}",
        lambda: f"{rng.choice(['id', 'time', 'size', 'total', 'order'])}{rng.choice([': ', '='])}{pick('0123456789', 8, 12)}",
        lambda: f"{rng.choice(['from', 'order', 'item', 'lot', 'page'])} {rng.choice(['/', '-', ' ']).join(number(4, 3, 3))}",
        lambda: f"{rng.choice(['on', 'date', 'since', ''])} {rng.choice(['.', '/', '-', ' ']).join(['0' + digit(), *number(2, 4)])}",
        lambda: f"{rng.choice(['sums', 'rows', 'values'])} {' '.join(number(3, 4, 5))}",
        lambda: f"{rng.choice(['part', 'model', 'code'])} {pick('ABXZ', 2, 2)}{pick('0123456789', 2, 2)}{pick('ABXZ0123456789', 12, 20)}",
    ]
    made = []
    for i in range(count):
        personal = i % 2 == 0
        value = rng.choice(yes if personal else no)()
        made.append((f"{' '.join(word() for _ in range(rng.randint(1, 6)))} {value} {word()}", personal))
    return made


@dataclass(frozen=True)
class Selector:
    """The trained trees and the score from which a candidate is reported."""

    trees: BoostedTrees
    threshold: float

    def select(self, text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """The best candidates that overlap neither each other nor ``taken``."""
        proposed = candidates(text)
        if not proposed:
            return []
        scores = self.trees.scores(np.array([describe(text, *span) for span in proposed], float))
        used: list[tuple[int, int]] = []
        for _, start, end in sorted(taken, key=lambda span: span[1:]):
            if used and start < used[-1][1]:
                used[-1] = used[-1][0], max(end, used[-1][1])
            else:
                used.append((start, end))
        chosen = []
        for score, span in sorted(zip(scores.tolist(), proposed, strict=True), key=lambda x: (-x[0], x[1][1:], x[1][0])):
            at = bisect.bisect(used, span[1:])
            if score >= self.threshold and (at == 0 or used[at - 1][1] <= span[1]) and (at == len(used) or span[2] <= used[at][0]):
                used.insert(at, span[1:])
                chosen.append(span)
        return chosen


def train_selector(precision: float = 0.995) -> Selector:
    """Train on made-up examples. The threshold is the lowest that keeps ``precision`` on a fifth of them."""
    rows = [(describe(text, *span), personal) for text, personal in examples() for span in candidates(text)]
    values, answers = np.array([row for row, _ in rows], float), np.array([personal for _, personal in rows], float)
    apart = np.arange(len(rows)) % 5 == 0
    trees = train_trees(values[~apart], answers[~apart])
    scores = trees.scores(values[apart])
    fits = [s for s in np.unique(scores) if answers[apart][scores >= s].mean() >= precision]
    return Selector(trees, max(0.5, float(min(fits, default=1.0))))


def spans_of(text: str | None, selector: Selector) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans found by rule and those selected among candidates, both by start, then by kind."""
    if not text or not _MAY_HOLD.search(text):
        return [], []
    rule = by_rule(text)
    return rule, sorted(selector.select(text, rule), key=lambda x: (x[1], SELECTED.index(x[0])))


def replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal(text: Column, selector: Selector) -> Column:
    """``rule`` and ``selected``: arrays of spans (kind, start, end) in code points, end exclusive.

    Both are ordered by start, then by kind. A null text has no spans.
    """
    prepare_workers(SparkSession.active())
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    both = pa.struct([("rule", pa.list_(span)), ("selected", pa.list_(span))])

    @F.arrow_udf(f"struct<rule:array<{SPAN}>, selected:array<{SPAN}>>")
    def find(texts: pa.Array) -> pa.Array:
        found = (spans_of(value.as_py(), selector) for value in texts)
        named = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        return pa.array([{"rule": named(rule), "selected": named(selected)} for rule, selected in found], both)

    return find(text)


def redact(text: Column, selector: Selector) -> Column:
    """The text with all that find_personal() finds replaced by its kind in brackets; null stays null.

    Finding and replacing share a worker.
    """
    prepare_workers(SparkSession.active())

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        values = (value.as_py() for value in texts)
        return pa.array((text and replace_spans(text, sum(spans_of(text, selector), [])) for text in values), pa.string())

    return replace(text)
