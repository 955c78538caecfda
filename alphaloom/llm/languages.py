"""Language of web pages: text, markup, address and host as evidence for one posterior.

Each piece of evidence gives a likelihood per language, and their logarithms add up (naive
Bayes).  The text speaks through character trigrams, learned from labelled documents.  The
language declared in the markup and the one named in the address are right with a fixed
probability.  What is known of the other pages of a host becomes the prior: counts by host,
smoothed towards those of its domain, which are smoothed towards those of all pages.  A page's
own evidence is taken out of these counts, so that it counts only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alphaloom.llm.main_text import MARKUP
from alphaloom.llm.texts import LOWER_ASCII, stage

#: Trigrams are counted in this many hashed slots for each language.
SLOTS = 1 << 16
#: About so many distinct texts of each language are learned from, or all if there are fewer.
TRAINING_DOCUMENTS = 20_000
#: How often a declared language and one in the address are right.
DECLARED_RIGHT, ADDRESS_RIGHT = 0.9, 0.8
#: Overlapping trigrams aren't independent, so their evidence counts for this share, and at most this much.
TEXT_SHARE, TEXT_MOST = 0.3, 30.0
#: Pages of a domain that weigh as much as one host's own, and so for all pages and a domain.
PRIOR_PAGES = 5.0
#: Address suffixes of the countries (and regions) where a language is spoken by most or by many.
#: Those that are sold for other uses, such as co, io, me and tv, say nothing.
SPOKEN_IN = {
    "ar": "ae bh dz eg iq jo kw lb ma om qa sa tn ye",
    "bg": "bg",
    "ca": "ad cat",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de li lu",
    "el": "cy gr",
    "en": "au ca gb ie in ng nz uk us za",
    "es": "ar bo cl cr cu do ec es gt hn mx ni pa pe py sv uy ve",
    "et": "ee",
    "fa": "ir",
    "fi": "fi",
    "fr": "be ca ch ci fr lu mc sn",
    "he": "il",
    "hi": "in",
    "hr": "hr",
    "hu": "hu",
    "id": "id",
    "is": "is",
    "it": "ch it sm",
    "ja": "jp",
    "ko": "kr",
    "lt": "lt",
    "lv": "lv",
    "nl": "be nl",
    "no": "no",
    "pl": "pl",
    "pt": "ao br mz pt",
    "ro": "md ro",
    "ru": "by ru",
    "sk": "sk",
    "sl": "si",
    "sr": "rs",
    "sv": "fi se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}


def trigram_slots(text: bytes) -> np.ndarray:
    """Slots of all byte trigrams of a lower-cased text."""
    data = np.frombuffer(text.translate(LOWER_ASCII), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            counts.setdefault(lang, np.zeros(SLOTS, np.int64))
            counts[lang] += np.bincount(trigram_slots(text), minlength=SLOTS)
        for lang, slots in counts.items():
            used = np.flatnonzero(slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(slots[used])],
                ["lang", "slot", "times"],
            )


def learn_trigrams(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Log probability of each slot by language, for every language of ``documents`` (text, lang).

    Each language is learned from about ``limit`` of its distinct texts, drawn at random.
    """
    usable = documents.where("lang IS NOT NULL AND text IS NOT NULL").select(F.lower("lang").alias("lang"), "text")
    texts = usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts"))
    shares = texts.select("lang", (F.lit(float(limit)) / F.col("texts")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = usable.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text").distinct()
    counts = (
        sample.select("lang", F.col("text").cast("binary").alias("text"))
        .mapInArrow(_count, "lang string, slot int, times long")
        .groupBy("lang", "slot")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    model = {}
    for lang, rows in counts.groupby("lang"):
        times = np.full(SLOTS, 0.5)
        times[rows["slot"]] += rows["times"]
        model[lang] = np.log(times / times.sum())
    return model


def _named(languages: list[str], codes: Column, right: float) -> Column:
    """Log likelihoods of the language codes found somewhere; none if no code is known."""
    wrong = (1 - right) / max(len(languages) - 1, 1)
    logs = [F.when(F.array_contains(codes, lang), float(np.log(right))).otherwise(float(np.log(wrong))) for lang in languages]
    known = F.arrays_overlap(codes, F.array(*map(F.lit, languages)))
    return F.when(known, F.array(*logs)).otherwise(F.array(*(F.lit(0.0) for _ in languages)))


def _spoken(suffix: Column) -> Column:
    """The languages of the country that an address suffix stands for; empty if it names none."""
    spoken = [F.when(suffix.isin(places.split()), lang) for lang, places in SPOKEN_IN.items()]
    return F.array_compact(F.array(*spoken))


def _posterior(*evidence: Column) -> Column:
    """Normalised probabilities from arrays of log likelihoods."""
    total = evidence[0]
    for other in evidence[1:]:
        total = F.zip_with(total, other, lambda a, b: a + b)
    weights = F.transform(F.array(total), lambda t: F.transform(t, lambda x: F.exp(x - F.array_max(t))))[0]
    return F.transform(
        F.array(weights), lambda w: F.transform(w, lambda x: x / F.aggregate(w, F.lit(0.0), lambda a, b: a + b))
    )[0]


def identify_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per page: (page_id, url, lang, probability, declared, in_address).

    ``declared`` is the language code in the markup, ``in_address`` the one in the path or else
    those of the suffix's country, with commas between them; both are empty if there is none.

    ``pages`` (page_id, url, html) is read whole; ``documents`` (text, lang) teaches the
    languages.  Without labelled documents, and for null pages without other evidence, the
    prior alone decides, and ``lang`` is null if no language is known.  Repeated rows are
    judged one by one.  Other columns are ignored.
    """
    model = learn_trigrams(documents)
    languages = sorted(model)
    if not languages:
        unknown = ["lang string", "probability double", "declared string", "in_address string"]
        return pages.selectExpr("page_id", "url", *(f"CAST(NULL AS {t}) AS {c}" for c, t in map(str.split, unknown)))
    table = pages.sparkSession.sparkContext.broadcast(np.stack([model[lang] for lang in languages]))

    @F.arrow_udf("array<double>")
    def text_evidence(values: pa.Array) -> pa.Array:
        out = []
        for value in values:
            slots = trigram_slots(MARKUP.sub(" ", value.as_py() or "").encode())
            logs = TEXT_SHARE * table.value[:, slots].sum(1)
            out.append(np.maximum(logs - logs.max(), -TEXT_MOST).tolist())
        return pa.array(out, pa.list_(pa.float64()))

    address = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_extract(address, r"^[a-z]+://(?:[^/@]*@)?([^/:?#]*)", 1)
    declared = F.regexp_extract(F.lower(F.coalesce("html", F.lit(""))), r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    in_path = F.regexp_extract(address, r"^[a-z]+://[^/]*/([a-z]{2})(?:[/?#-]|$)", 1)
    suffix = F.regexp_extract(host, r"\.([a-z]+)$", 1)
    judged = pages.select(
        "page_id",
        "url",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        declared.alias("declared"),
        F.when(in_path.isin(languages), F.array(in_path)).otherwise(_spoken(suffix)).alias("in_address"),
        text_evidence("html").alias("text_evidence"),
    )
    judged = stage(
        judged.withColumn(
            "evidence",
            F.zip_with(
                "text_evidence",
                F.zip_with(
                    _named(languages, F.array("declared"), DECLARED_RIGHT),
                    _named(languages, F.col("in_address"), ADDRESS_RIGHT),
                    lambda a, b: a + b,
                ),
                lambda a, b: a + b,
            ),
        ).drop("text_evidence"),
        "page-languages",
    )
    each = judged.withColumn("own", _posterior(F.col("evidence")))
    sums = [F.sum(F.col("own")[i]) for i in range(len(languages))]
    # Expected pages in each language, by host, by domain and in all; hosts are far fewer than pages.
    hosts = each.groupBy("domain", "host").agg(F.array(*sums).alias("host_pages"))
    add = [F.sum(F.col("host_pages")[i]) for i in range(len(languages))]
    domains = hosts.groupBy("domain").agg(F.array(*add).alias("domain_pages"))
    overall = each.agg(F.array(*sums)).first()[0] or [0.0] * len(languages)
    counted = stage(hosts.join(domains, "domain").select("host", "host_pages", "domain_pages"), "host-languages")

    def others(pages_: Column) -> Column:
        """Counts without the page itself."""
        return F.zip_with(pages_, F.col("own"), lambda n, own: F.greatest(n - own, F.lit(0.0)))

    def smoothed(pages_: Column, towards: Column) -> Column:
        whole = F.aggregate(pages_, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(pages_, towards, lambda n, p: (n + PRIOR_PAGES * p) / (whole + PRIOR_PAGES))

    even = F.array(*(F.lit(1 / len(languages)) for _ in languages))
    best = each.join(counted, "host")
    prior = even
    for name, pages_ in (("all", F.array(*map(F.lit, map(float, overall)))), ("domain", F.col("domain_pages")), ("host", F.col("host_pages"))):
        best = best.withColumn(f"{name}_others", others(pages_))
        best = best.withColumn(f"{name}_share", smoothed(F.col(f"{name}_others"), prior))
        prior = F.col(f"{name}_share")
    best = best.withColumn("posterior", _posterior(F.col("evidence"), F.transform(prior, lambda p: F.log(p))))
    top = F.array_max("posterior")
    names = F.array(*(F.lit(lang) for lang in languages))
    return best.select(
        "page_id",
        "url",
        F.element_at(names, F.array_position("posterior", top).cast("int")).alias("lang"),
        top.alias("probability"),
        "declared",
        F.array_join("in_address", ",").alias("in_address"),
    )
