"""Identity resolution: find accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import repartition_for_compute
from tallyhouse.functions.rules import all_not_null
from tallyhouse.functions.text import normalize_email, normalize_text, normalize_phone
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.near_texts import find_one_edit_pairs
from tallyhouse.workspace import materialize

# Approximate batch size for pairing accounts that share a name.
ACCOUNTS_PER_BATCH = 512


def identity_groups(customers: DataFrame) -> DataFrame:
    """Return each account's group id and group size, linking accounts transitively by shared email or phone.

    The group id is the group's minimum customer id. Accounts that share a contact are linked only to that
    contact's minimum id, so the edge count stays linear even for a phone number shared by millions.
    """
    accounts = customers.where(all_not_null("customer_id"))
    normalized = accounts.select(
        "customer_id",
        normalize_email("email").alias("email"),
        normalize_phone("phone").alias("phone"),
    )
    normalized = materialize(normalized, "contacts")
    # Normalized emails contain an @ and phones only digits, so they can share a column without colliding.
    contacts = normalized.select(
        "customer_id", F.explode(F.array("email", "phone")).alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("customer_id").alias("first_account"), F.count("*").alias("accounts")
        )
        .where(F.col("accounts") > 1)
    )
    members = connected_components(
        skew_join(contacts, shared_contacts, ["contact"]),
        "customer_id",
        "first_account",
    )
    members = members.toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    account_groups = normalized.join(members, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    return skew_join(account_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def similar_names(
    customers: DataFrame, batch_size: int = ACCOUNTS_PER_BATCH
) -> DataFrame:
    """Return pairs of accounts in the same region whose normalized names are within edit distance 1.

    Names are compared once per distinct spelling, identified by its minimum customer id. Accounts are paired
    only after their spellings have matched, so no non-matching pairs are generated. Very common names are
    split into batches across tasks to avoid skew.
    """
    accounts = customers.where(all_not_null("customer_id", "region")).select(
        "customer_id", "region", normalize_text("full_name").alias("name")
    )
    accounts = accounts.where(F.col("name") != "")
    spellings = accounts.groupBy("region", "name").agg(
        F.min("customer_id").alias("spelling"), F.count("*").alias("namesakes")
    )
    accounts = materialize(
        skew_join(accounts, spellings, ["region", "name"]), "account-names"
    )
    spellings = accounts.where(F.col("customer_id") == F.col("spelling"))

    fuzzy_pairs = find_one_edit_pairs(spellings, "spelling", "name", ["region"]).toDF(
        "spelling", "other_spelling"
    )
    exact_pairs = spellings.where(F.col("namesakes") > 1).select(
        "spelling", F.col("spelling").alias("other_spelling")
    )
    batch_id = F.pmod(
        F.xxhash64("customer_id"), F.ceil(F.col("namesakes") / batch_size)
    )
    batches = accounts.groupBy("spelling", batch_id.alias("batch"), "region").agg(
        F.collect_list("customer_id").alias("ids")
    )
    other_batches = batches.drop("region").toDF(
        "other_spelling", "other_batch", "other_ids"
    )
    is_fuzzy_match = F.col("spelling") != F.col("other_spelling")
    matches = skew_join(
        skew_join(fuzzy_pairs.unionByName(exact_pairs), batches, ["spelling"]),
        other_batches,
        ["other_spelling"],
    )
    return (
        repartition_for_compute(
            matches, "spelling", "batch", "other_spelling", "other_batch"
        )
        .withColumn("account", F.explode("ids"))
        .withColumn("other_account", F.explode("other_ids"))
        .where(is_fuzzy_match | (F.col("account") < F.col("other_account")))
        .select(
            F.least("account", "other_account").alias("customer_a"),
            F.greatest("account", "other_account").alias("customer_b"),
            "region",
            is_fuzzy_match.cast("int").alias("distance"),
        )
    )
