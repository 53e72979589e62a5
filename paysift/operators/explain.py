"""Reasons, explanations and customer messages for decided payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions import text as tx
from paysift.sources.schemas import AMOUNT, CARD, DEVICE, EMAIL, ID

# Derived features and the raw columns a payment needs for them to exist.
DERIVED_NEEDS = {
    "hour": (),
    "day": (),
    "card1_txn_count_past": (CARD,),
    "card1_amt_mean_past": (CARD, AMOUNT),
    "card1_device_degree": (CARD, DEVICE),
    "card1_email_degree": (CARD, EMAIL),
}
MAX_REASONS = 3


def feature_importance(importance: DataFrame) -> DataFrame:
    """Normalise each model's importances to sum 1 (zeros stay zeros), average over models, rank descending."""
    rows = importance.dropDuplicates(["model_name", "feature_name"])
    sums = rows.groupBy("model_name").agg(F.sum("importance").alias("total"))
    norm = rows.join(sums, "model_name").withColumn(
        "share", F.when(F.col("total") > 0, F.col("importance") / F.col("total")).otherwise(F.lit(0.0)))
    per_feature = norm.groupBy("feature_name").agg(F.sum("share").alias("share_sum"),
                                                   F.collect_set("model_name").alias("models"))
    # One row per model feature (a fixed, small list): windows over all of it are bounded.
    everything = Window.partitionBy()
    n_models = F.size(F.array_distinct(F.flatten(F.collect_list("models").over(everything))))
    ranked = per_feature.withColumn("importance", F.col("share_sum") / n_models)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature_name").asc())
    return ranked.select("feature_name", "importance", F.row_number().over(w).cast("int").alias("importance_rank"))


def reason_labels(importance: DataFrame) -> DataFrame:
    return importance.select("feature_name").distinct().select(
        "feature_name", tx.reason_label(F.col("feature_name")).alias("label"))


def ranked_features(importance: DataFrame) -> list[str]:
    """Feature names in importance order (the model's feature list: small and fixed)."""
    return [r["feature_name"] for r in feature_importance(importance).orderBy("importance_rank").collect()]


def presence_flags(payments: DataFrame, identity: DataFrame | None, features: list[str]) -> DataFrame:
    """Per payment id, whether some row holds a non-null value in each needed column."""
    needed = set()
    for f in features:
        needed.update(DERIVED_NEEDS.get(f, (f,)))
    p_cols = [c for c in sorted(needed) if c in payments.columns and c != ID]
    out = payments.groupBy(ID).agg(*[F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in p_cols]) \
        if p_cols else payments.select(ID).distinct()
    if identity is not None:
        i_cols = [c for c in sorted(needed) if c in identity.columns and c != ID and c not in p_cols]
        if i_cols:
            idf = identity.groupBy(ID).agg(*[F.max(F.col(c).isNotNull()).alias(f"has_{c}") for c in i_cols])
            out = out.join(idf, ID, "left").fillna(False, subset=[f"has_{c}" for c in i_cols])
    return out


def _has(feature: str, available: set[str]) -> Column | None:
    needs = DERIVED_NEEDS.get(feature, (feature,))
    if any(n not in available for n in needs):
        return None
    expr = F.lit(True)
    for n in needs:
        expr = expr & F.coalesce(F.col(f"has_{n}"), F.lit(False))
    return expr


def reasons_column(features: list[str], available: set[str]) -> Column:
    """Up to three distinct labels in importance order, skipping features the payment lacks."""
    labels = [tx.reason_label_py(f) for f in features]
    fallback = []
    for lab in labels:
        if lab not in fallback:
            fallback.append(lab)
    fallback = fallback[:MAX_REASONS]
    items = []
    for f, lab in zip(features, labels):
        has = _has(f, available)
        if has is not None:
            items.append(F.when(has, F.lit(lab)))
    if not items:
        return F.array(*[F.lit(x) for x in fallback]).cast("array<string>")
    picked = F.slice(F.array_distinct(F.filter(F.array(*items), lambda x: x.isNotNull())), 1, MAX_REASONS)
    return F.when(F.size(picked) > 0, picked).otherwise(F.array(*[F.lit(x) for x in fallback]))


def payment_reasons(decisions: DataFrame, payments: DataFrame, identity: DataFrame | None,
                    importance: DataFrame) -> DataFrame:
    features = ranked_features(importance)
    flags = presence_flags(payments, identity, features)
    available = {c[len("has_"):] for c in flags.columns if c.startswith("has_")}
    j = decisions.join(flags, ID, "left")
    return j.select(*decisions.columns, reasons_column(features, available).alias("reasons"))


def explain_decisions(decisions: DataFrame, payments: DataFrame, identity: DataFrame | None,
                      importance: DataFrame) -> DataFrame:
    with_reasons = payment_reasons(decisions, payments, identity, importance)
    return with_reasons.withColumn("explanation", tx.status_explanation(F.col("status"), F.col("reasons")))


def localized_reasons(with_reasons: DataFrame) -> DataFrame:
    """Two rows per payment: the reasons as one English and one Malay text."""
    langs = F.array(*[F.struct(F.lit(lang).alias("language"), tx.localized_reasons(F.col("reasons"), lang)
                               .alias("reasons_text")) for lang in (tx.ENGLISH, tx.MALAY)])
    return with_reasons.select(ID, F.explode(langs).alias("r")).select(ID, "r.language", "r.reasons_text")


def payment_amounts(payments: DataFrame) -> DataFrame:
    """First non-null amount per payment (repeated deliveries carry the same amount)."""
    return payments.groupBy(ID).agg(F.min(AMOUNT).alias(AMOUNT))


def flag_fallback_messages(flagged: DataFrame, amounts: DataFrame) -> DataFrame:
    """Four template messages per flagged payment: two languages x two reading levels."""
    j = flagged.select(ID).join(amounts, ID, "left")
    amt = F.col(AMOUNT)
    variants = F.array(*[F.struct(F.lit(lang).alias("language"), F.lit(low).alias("low_literacy"),
                                  tx.fallback_message(lang, low, amt).alias("message"))
                         for lang in (tx.ENGLISH, tx.MALAY) for low in (False, True)])
    return j.select(ID, F.explode(variants).alias("v")).select(ID, "v.language", "v.low_literacy", "v.message")


def clean_generated(messages: DataFrame) -> DataFrame:
    return messages.withColumn("cleaned_text", tx.clean_message(F.col("generated_text")))


def screen_generated(messages: DataFrame) -> DataFrame:
    cleaned = clean_generated(messages)
    lang = tx.normalize_language(F.col("language"))
    return cleaned.withColumn("language_norm", lang) \
        .withColumn("rejected", tx.reject_message(F.col("cleaned_text"), F.col("language_norm")))


def choose_flag_messages(flagged: DataFrame, amounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Accepted generated text from the latest message of each flagged payment, else the template."""
    screened = screen_generated(messages)
    latest = screened.groupBy(ID).agg(F.max(F.struct(
        "generated_at", "cleaned_text", "language_norm", "rejected")).alias("m"))
    j = flagged.select(ID).join(latest, ID, "left").join(amounts, ID, "left")
    language = F.coalesce(F.col("m.language_norm"), F.lit(tx.ENGLISH))
    use_generated = F.col("m").isNotNull() & ~F.col("m.rejected")
    template = tx.fallback_message_for(language, F.lit(False), F.col(AMOUNT))
    return j.select(ID, language.alias("language"),
                    F.when(use_generated, F.lit("generated")).otherwise(F.lit("template")).alias("source"),
                    F.when(use_generated, F.col("m.cleaned_text")).otherwise(template).alias("message"))


# What the prompt asks for, per language and reading level, and the reply words that the message must offer.
PROMPT_LANGUAGES = {tx.ENGLISH: ("English", "YES", "NO"), tx.MALAY: ("Malay as spoken in Malaysia", "YA", "TIDAK")}
PROMPT_LEVELS = {False: "an adult who reads news", True: "someone who reads slowly: short, common words only"}


def build_flag_prompts(flagged_with_reasons: DataFrame, amounts: DataFrame) -> DataFrame:
    """One prompt per flagged payment, language and reading level, for an offline text generator.

    Each is a short brief of named facts; an unknown amount is left out.
    """
    j = flagged_with_reasons.select(ID, "reasons").join(amounts, ID, "left")
    amount = F.when(F.col(AMOUNT).isNull(), "").otherwise(
        F.concat(F.lit("Amount: RM"), tx.money_text(F.col(AMOUNT)), F.lit("\n")))
    variants = []
    for language, (name, yes, no) in PROMPT_LANGUAGES.items():
        for low, reader in PROMPT_LEVELS.items():
            prompt = F.concat(
                F.lit("Task: text message asking a customer whether a paused payment is theirs\n"), amount,
                F.lit("Signals: "), tx.localized_reasons(F.col("reasons"), language),
                F.lit(f"\nLanguage: {name}\nReader: {reader}\nReplies offered: {yes} (mine), {no} (not mine)\nLength: under 40 words"))
            variants.append(F.struct(F.lit(language).alias("language"), F.lit(low).alias("low_literacy"), prompt.alias("prompt")))
    return j.select(ID, F.explode(F.array(*variants)).alias("v")).select(ID, "v.language", "v.low_literacy", "v.prompt")
