"""Personal data in texts, by weak supervision. Built from DataFrame functions only.

Fixed patterns find well-formed mail and network addresses, payment cards and phone numbers. Looser
patterns propose further spans. Labelers vote on every span: patterns on its form, gazetteers on the
words beside it, context on what the text before it speaks of. Expectation-maximisation over the counts
of each combination of votes estimates how reliable each labeler is, and its posteriors train a
logistic classifier that decides on the proposed spans.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.session import cut_lineage

#: Kinds in the order in which spans are listed, with what stands for them in a redacted text.
KINDS = ("email", "ip", "card", "phone", "name")

#: Patterns find the same as their plain greedy forms, but never go back over what they have read.
#: A start inside a run of the pattern's own characters is not tried, except where a match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Looser forms: hidden mail addresses, a card next to other digits, national phone numbers, full names.
HIDDEN_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++"
LONE_CARD = r"(?<![0-9])[0-9]{4}[ -]?+[0-9]{4}[ -]?+[0-9]{4}[ -]?+[0-9]{4}(?![0-9])"
NATIONAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"
FULL_NAME = r"(?<![\p{L}.])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?+"

#: Common given names in the languages of the corpus.
GIVEN_NAMES = (
    "Anna Antonio Carlos Carmen Charles Claire David Elena Elizabeth Emma François Hans Jean James Jennifer John José Juan Julia "
    "Karl Klaus Laura Linda Louis Lucía Luis Manuel María Marie Mary Michael Michel Nicolas Patricia Paul Peter Pierre Robert "
    "Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()
#: Words before personal data, and words before numbers that identify things instead.
PERSONAL_CUES = r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|contact|mail|e-mail|write|card|visa|account|name|dear|telefon|téléphone|teléfono|correo|karte|carte|tarjeta)\b"
OTHER_CUES = r"(?i)\b(?:isbn|issn|version|page|pages|order|item|invoice|total|price|serial|part|section|figure|build|id)\b"


def _spans(text: Column, pattern: str, kind: str, proposed: bool, possible: Column) -> Column:
    """Array of ``{kind, start, end, hit, before, proposed}`` for the matches, in characters.

    Start positions come from the lengths of the pieces between the matches. They are summed in parts as long as
    there are parts, because each addition copies the array: a text with n matches costs n to the power 1.5.
    """
    span = "struct<kind:int,start:int,end:int,hit:string,before:string,proposed:boolean>"
    empty = F.array().cast(f"array<{span}>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    width = lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))
    total = lambda part: F.aggregate(part, F.lit(0), lambda at, x: at + width(x))

    def located(begin: Column, part: Column) -> Column:
        return F.aggregate(
            part,
            F.struct(begin.alias("at"), empty.alias("done")),
            lambda acc, x: F.struct(
                (acc["at"] + width(x)).alias("at"),
                F.when(x["hit"].isNull(), acc["done"])
                .otherwise(
                    F.concat(
                        acc["done"],
                        F.array(
                            F.struct(
                                F.lit(KINDS.index(kind)).alias("kind"),
                                (acc["at"] + F.length(x["gap"])).alias("start"),
                                (acc["at"] + width(x)).alias("end"),
                                x["hit"].alias("hit"),
                                F.right(x["gap"], F.lit(40)).alias("before"),
                                F.lit(proposed).alias("proposed"),
                            )
                        ),
                    )
                )
                .alias("done"),
            ),
            lambda acc: acc["done"],
        )

    def parts(all_pairs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_pairs))).cast("int")
        return F.transform(F.sequence(F.lit(0), F.ceil(F.size(all_pairs) / size).cast("int") - 1), lambda i: F.slice(all_pairs, i * size + 1, size))

    def joined(split: Column) -> Column:
        begins = F.aggregate(split, F.array(F.lit(0)), lambda acc, part: F.concat(acc, F.array(F.element_at(acc, -1) + total(part))))
        return F.flatten(F.zip_with(begins, split, lambda begin, part: F.when(part.isNotNull(), located(begin, part)).otherwise(empty)))

    found = F.get(F.transform(F.transform(F.array(pairs), parts), joined), F.lit(0))  # names the arrays, so that each is made once
    return F.when(possible, found).otherwise(empty)


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check-digit rule of payment cards."""
    value = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int"))))
    return F.aggregate(value, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _valid_card(s: Column) -> Column:
    return F.length(_digits(s["hit"])).between(16, 19) & _luhn(_digits(s["hit"]))


def _valid_ip(s: Column) -> Column:
    return F.forall(F.split(s["hit"], r"\."), lambda part: F.length(F.regexp_replace(part, "^0+(?=.)", "")).between(1, 3) & (F.substring(F.regexp_replace(part, "^0+(?=.)", ""), 1, 3).cast("int") <= 255))


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, base, proposed`` of every whole text: spans by the fixed patterns, and further ones."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digits = text.rlike("[0-9]{3}")
    base = {
        "email": _spans(text, EMAIL, "email", False, F.contains(text, F.lit("@"))),
        "ip": F.filter(_spans(text, IP, "ip", False, text.rlike(r"[0-9]\.[0-9]")), _valid_ip),
        "card": F.filter(_spans(text, CARD, "card", False, text.rlike("[0-9](?:[ -]?+[0-9]){15}")), _valid_card),
        "phone": F.filter(_spans(text, PHONE, "phone", False, F.contains(text, F.lit("+"))), lambda s: F.length(_digits(s["hit"])).between(8, 15)),
    }
    looser = [
        _spans(text, HIDDEN_EMAIL, "email", True, text.rlike(r"(?i)[(\[]at[)\]]")),
        F.filter(_spans(text, LONE_CARD, "card", True, digits & text.rlike(LONE_CARD)), _valid_card),
        _spans(text, NATIONAL_PHONE, "phone", True, digits & text.rlike(NATIONAL_PHONE)),
        _spans(text, FULL_NAME, "name", True, text.rlike("(?:M[rs]|Dr|Prof|Herr|Frau|Madame|Monsieur|Señora?)[s.]{0,2} ")),
    ]
    found = docs.select(F.col(id_col), F.concat(*base.values()).alias("__base"), F.concat(*looser).alias("__proposed"))
    apart = F.filter("__proposed", lambda p: ~F.exists("__base", lambda b: (b["start"] < p["end"]) & (p["start"] < b["end"])))
    return found.select(id_col, F.col("__base").alias("base"), apart.alias("proposed"))


#: Each labeler says yes (1), no (-1) or nothing (0) about a span ``s``.
def _labelers() -> dict[str, callable]:
    names = "|".join(GIVEN_NAMES)
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    return {
        "strict_form": lambda s: vote(~s["proposed"] | (s["kind"] == KINDS.index("card")), s["hit"].rlike("^[0-9]{3}\\.[0-9]{3}\\.")),
        "gazetteer": lambda s: vote(F.concat_ws(" ", s["before"], s["hit"]).rlike(rf"(?<!\p{{L}})(?:{names})(?!\p{{L}})"), F.lit(False)),
        "context": lambda s: vote(s["before"].rlike(PERSONAL_CUES), s["before"].rlike(OTHER_CUES)),
        "variety": lambda s: vote(F.length(F.regexp_replace(s["hit"], r"(.)(?=.*\1)", "")) > 4, F.length(F.regexp_replace(s["hit"], r"(.)(?=.*\1)", "")) < 4),
    }


LABELERS = ("strict_form", "gazetteer", "context", "variety")


def estimate_reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 30) -> dict[tuple[int, ...], float]:
    """Posterior that a span is personal data, for each combination of votes, by expectation-maximisation.

    Each labeler has its own rates of saying yes, no or nothing about true and about false spans. It
    starts from the balance of votes.
    """
    belief = {v: 1 / (1 + exp(-2.0 * sum(v))) for v in patterns}
    for _ in range(rounds):
        true = sum(n * belief[v] for v, n in patterns.items())
        total = sum(patterns.values())
        odds0 = log((true + 1) / (total - true + 1))
        rates = {}
        for i in range(len(LABELERS)):
            for said in (-1, 0, 1):
                yes = sum(n * belief[v] for v, n in patterns.items() if v[i] == said)
                no = sum(n * (1 - belief[v]) for v, n in patterns.items() if v[i] == said)
                rates[i, said] = log((yes + 1 + (said > 0)) / (true + 4)) - log((no + 1 + (said < 0)) / (total - true + 4))
        belief = {v: 1 / (1 + exp(-max(-30.0, min(30.0, odds0 + sum(rates[i, said] for i, said in enumerate(v)))))) for v in patterns}
    return belief


def train_classifier(patterns: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float], steps: int = 400) -> list[float]:
    """Weights of a logistic model, one for each labeler's vote and a constant, fitted to the posteriors."""
    weights, total = [0.0] * (len(LABELERS) + 1), max(1, sum(patterns.values()))
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for v, n in patterns.items():
            x = (*v, 1)
            p = 1 / (1 + exp(-sum(w * a for w, a in zip(weights, x, strict=True))))
            for i, a in enumerate(x):
                slope[i] += n / total * (p - belief[v]) * a
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, base, added`` of every whole text: arrays of ``{kind, start, end}`` in characters.

    ``base`` holds all that the fixed patterns find; ``added`` the proposed spans that the classifier
    accepts, none of which overlaps a base span. Both by kind in the order of ``KINDS``, then start. A
    null or empty text has neither. The driver only sees how often each combination of votes occurs,
    at most three to the number of labelers.
    """
    candidates = cut_lineage(candidate_spans(docs, id_col, text_col), "candidate_spans")
    labelers = _labelers()
    votes = candidates.select(F.explode(F.concat("base", "proposed")).alias("s")).select(*[labelers[n](F.col("s")).alias(n) for n in LABELERS])
    patterns = {tuple(r[n] for n in LABELERS): r["count"] for r in votes.groupBy(*LABELERS).count().collect()}
    weights = train_classifier(patterns, estimate_reliabilities(patterns)) if patterns else [0.0] * (len(LABELERS) + 1)
    accepts = lambda s: reduce(lambda a, b: a + b, [labelers[n](s) * w for n, w in zip(LABELERS, weights, strict=False)]) + weights[-1] > 0
    plain = lambda c: F.transform(F.array_sort(c), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return candidates.select(id_col, plain(F.col("base")).alias("base"), plain(F.filter("proposed", accepts)).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span (``{kind, start, end}``) replaced by its kind in angle brackets; where spans
    overlap, the first one's mark stands for both."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    marks = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    done = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(marks, s["kind"]))).otherwise(acc["out"]).alias("out"),
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)
