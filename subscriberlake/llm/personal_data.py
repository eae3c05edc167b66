"""Personal data in texts: fixed rules plus spans found by weak supervision.

The fixed rules give the base spans.  Looser patterns propose further
candidates, and labelers that may err (the shape of the span, lists of known
names, words before it) vote on all of them.  Expectation-maximisation over
the votes of the whole corpus estimates how reliable each labeler is, and a
logistic classifier trained on its estimates decides about the candidates.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .support import stored, texts

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms: a mail address spelled out or with blanks around the at sign, telephone numbers without a
# country code, and single numbers of a longer row of digits, which the fixed rules take as one and refuse.
SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}){1,4}", re.ASCII)
LOCAL_PHONE = re.compile(r"(?<![0-9+.(-])(?<!\+[0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9]|[.-][0-9])")
SPACED_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: @ ?|@ )[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,4}")
TRUNK_PHONE = re.compile(r"(?<![\w.+-])0[1-9][0-9]{8,9}(?![\w-]|\.[0-9])")
ROW_PHONE = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])")
ROW_CARD = re.compile(r"(?<![\w.+-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![\w-]|\.[0-9])")

# Words that announce a kind of personal data in English, French, German and Spanish.
CUES = {
    "email": ("mail", "e-mail", "email", "contact", "courriel", "correo", "write"),
    "ip": ("ip", "address", "host", "server", "login", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "handy", "téléphone", "teléfono", "whatsapp"),
}
# Known names: mail providers and common top-level domains, and country calling codes.
MAIL_NAMES = ("gmail", "yahoo", "outlook", "hotmail", "proton", "com", "org", "net", "de", "fr", "es", "edu", "example")
CALLING_CODES = ("1", "33", "34", "44", "49", "39", "31", "41", "43", "52", "54", "91")
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
CANDIDATE = pa.struct([*SPAN, ("votes", pa.string())])


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str):
    """Leftmost mail addresses, in time linear in the text: the part before each ``@`` is read backwards."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_CHARACTERS))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by the fixed rules, in code points, by kind and start."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    for m in ADDRESS.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups()):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 38:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            found.append((3, *m.span()))
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of candidates that the fixed rules miss."""
    patterns = [(2, ROW_CARD), (3, LOCAL_PHONE), (3, TRUNK_PHONE)]
    if "at)" in text or "at]" in text:
        patterns.append((0, SPELLED_EMAIL))
    if " @" in text or "@ " in text:
        patterns.append((0, SPACED_EMAIL))
    if "+" in text:
        patterns.insert(0, (3, ROW_PHONE))
    found: list[tuple[int, int, int]] = []
    for kind, pattern in patterns:
        found += apart([(kind, *m.span()) for m in pattern.finditer(text)], found)
    return found


def apart(candidates: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The candidates that touch none of the taken spans."""
    if not candidates or not taken:
        return candidates
    covered = np.zeros(max(span[2] for span in candidates + taken), bool)
    for _, start, end in taken:
        covered[start:end] = True
    return [c for c in candidates if not covered[c[1] : c[2]].any()]


def votes(text: str, kind: int, start: int, end: int) -> str:
    """One vote per labeler (``+`` for, ``-`` against, ``0`` none) and the kind: shape, known names, words before, surroundings."""
    span, name = text[start:end], KINDS[kind]
    digits = sum(map(span.count, "0123456789"))
    if name == "email":
        shape = "+" if "@" in span else "0"
        known = "+" if any(w.lower() in MAIL_NAMES for w in WORD.findall(span)) else "0"
    elif name == "phone":
        shape = "+" if span[0] == "+" or "(" in span else "0" if 9 <= digits <= 11 else "-"
        known = "+" if span[0] == "+" and span[1:].startswith(CALLING_CODES) else "0"
    elif name == "card":
        shape = "+" if passes_luhn("".join(filter(str.isdigit, span))) else "-"
        known = "0"
    else:
        shape = "+"
        known = "0"
    cues = {w.lower() for w in WORD.findall(text[max(0, start - 40) : start])[-4:]}
    context = "+" if cues.intersection(CUES[name]) else "-" if any(cues.intersection(c) for k, c in CUES.items() if k != name) else "0"
    # A number complete in itself may stand beside others; a part of one may not.
    reach = 1 if name == "card" or span[0] == "+" else 2
    around = text[max(0, start - reach) : start] + text[end : end + reach]
    number = "-" if name != "email" and any(c in "0123456789=/_#$%" for c in around) else "0"
    return shape + known + context + number + str(kind)


def reliabilities(ballots: np.ndarray, counts: np.ndarray, sure: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each ballot's spans are personal data, by expectation-maximisation.

    ``ballots`` holds one row of votes (-1, 0, 1) per distinct ballot,
    ``counts`` how many spans have it, and ``sure`` how many of these the fixed
    rules found, which are personal data in any case.  Labelers err independently, each at its
    own rates; the first guess is the balance of votes.
    """
    def with_sure(guess):
        return (sure + (counts - sure) * guess) / counts

    truth = with_sure(1 / (1 + np.exp(-1.5 * ballots.sum(1) - 0.5)))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - truth), counts * truth])
        score = np.log(weights.sum(1) + 1)[:, None].repeat(len(ballots), 1)
        for labeler in ballots.T:
            cast = np.stack([labeler == v for v in (-1, 0, 1)], 1)
            prior = np.array([[2, 2, 1], [1, 2, 2]])  # a vote speaks for its own side unless the data say otherwise
            rates = weights @ cast + prior
            score += np.log(rates / rates.sum(1, keepdims=True)) @ cast.T
        truth = with_sure(1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50))))
    return truth


def span_classifier(ballots: np.ndarray, kinds: np.ndarray, counts: np.ndarray, truth: np.ndarray, steps: int = 500) -> np.ndarray:
    """Probability of each ballot by logistic regression on votes and kind, trained on the estimates ``truth``."""
    features = np.column_stack([np.ones(len(ballots)), ballots > 0, ballots < 0, kinds[:, None] == np.arange(len(KINDS))]).astype(float)
    share, weights = counts / counts.sum(), np.zeros(features.shape[1])
    for _ in range(steps):
        found = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * (share * found * (1 - found))) @ features + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (share * (truth - found)) - 1e-4 * weights)
        weights += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-features @ weights))


def personal_data(docs: DataFrame, least: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``base`` and ``spans``, arrays of (kind, start, end) by kind and start.

    ``kind`` is an index into ``KINDS``; positions count code points and ``end``
    is exclusive.  ``spans`` holds the base spans and the candidates whose
    probability is at least ``least`` and that do not touch a base span.
    NULL and empty texts have none.
    """

    def find(batches):
        for batch in batches:
            base, loose = [], []
            for raw in batch.column(1).to_pylist():
                text = str(raw, "utf-8", "replace")
                own = base_spans(text)
                more = apart(loose_spans(text), own)
                base.append([{"kind": k, "start": s, "end": e, "votes": votes(text, k, s, e)} for k, s, e in own])
                loose.append([{"kind": k, "start": s, "end": e, "votes": votes(text, k, s, e)} for k, s, e in more])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, pa.list_(CANDIDATE)), pa.array(loose, pa.list_(CANDIDATE))], ["doc_id", "base", "loose"]
            )

    item = "array<struct<kind: int, start: int, end: int, votes: string>>"
    found = stored(texts(docs, id_col, text_col).mapInArrow(find, f"doc_id long, base {item}, loose {item}"), "personal-data")
    # At most 3^4 ballots for each kind reach the driver.
    spans = found.select(F.size("base").alias("sure"), F.posexplode(F.concat("base", "loose")).alias("at", "c"))
    tally = spans.groupBy("c.votes").agg(F.count("*").alias("n"), F.count_if(F.col("at") < F.col("sure")).alias("sure")).toPandas()
    accepted = []
    if len(tally):
        ballots = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in x[:-1]] for x in tally["votes"]])
        kinds, counts = tally["votes"].str[-1].astype(int).to_numpy(), tally["n"].to_numpy(float)
        chance = span_classifier(ballots, kinds, counts, reliabilities(ballots, counts, tally["sure"].to_numpy(float)))
        accepted = tally["votes"][chance >= least].tolist()

    def bare(c: Column) -> Column:
        return F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))

    base = F.transform("base", bare)
    more = F.transform(F.filter("loose", lambda c: c["votes"].isin(accepted)), bare)
    return found.select("doc_id", F.array_sort(base).alias("base"), F.array_sort(F.concat(base, more)).alias("spans"))


def written(spans: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets; overlapping spans become one."""

    def blank(text, spans):
        def one(text, own):
            if own is None or not len(own):
                return text
            parts, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in own):
                if start >= at:
                    parts += [text[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            return "".join(parts) + text[at:]

        return text.combine(spans, one)

    hide = F.pandas_udf(blank, "string")
    spans = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("redact_id"), F.col("spans").alias("redact_spans"))
    joined = docs.join(spans.dropDuplicates(["redact_id"]), F.col(id_col) == F.col("redact_id"), "left")
    return joined.withColumn(text_col, F.when(F.col("redact_id").isNotNull(), hide(text_col, "redact_spans")).otherwise(F.col(text_col))).select(*docs.columns)
