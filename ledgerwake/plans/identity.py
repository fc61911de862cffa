"""Customer identity resolution based on shared contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from ledgerwake.banking import CUSTOMERS
from ledgerwake.operators.components import connected_components
from ledgerwake.operators.joins import lookup_join
from ledgerwake.plans.events import staged_events
from ledgerwake.session import materialize

MIN_PHONE_DIGITS = 7


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Cluster customers that have ever shared an email or phone, directly or transitively.

    Customers sharing a contact are linked to the lowest customer ID (the hub) instead of pairwise.
    This keeps the edge count linear, not quadratic, when millions share a placeholder phone.
    """
    contacts = materialize(_extract_contacts(raw), "contacts")
    valid_contacts = contacts.filter("contact is not null")
    hubs = (
        valid_contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("hub"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(valid_contacts, hubs, ["contact"], "inner").select(
        "customer_id", "hub"
    )
    components = connected_components(edges)

    non_root_members = components.selectExpr(
        "node as customer_id", "component as cluster_id"
    )
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        expr("count(*) + 1 as cluster_size")
    )
    customers = (
        contacts.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
    )
    clustered = customers.withColumn(
        "cluster_id", coalesce("cluster_id", "customer_id")
    )
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).selectExpr(
        "customer_id", "cluster_id", "coalesce(cluster_size, 1) as cluster_size"
    )


def _extract_contacts(raw: DataFrame) -> DataFrame:
    """Return each customer's distinct normalized emails and phones; invalid values become null."""
    events = staged_events(raw, CUSTOMERS, ["customer_id", "email", "phone"])
    normalized = events.filter("customer_id is not null").selectExpr(
        "customer_id",
        "lower(trim(email)) as email",
        "regexp_replace(phone, '[^0-9]', '') as phone",
    )
    email_expr = "if(contains(email, '@'), email, null)"
    phone_expr = f"if(length(phone) >= {MIN_PHONE_DIGITS}, phone, null)"
    contacts = normalized.selectExpr(
        "customer_id", f"explode(array({email_expr}, {phone_expr})) as contact"
    )
    return contacts.distinct()
