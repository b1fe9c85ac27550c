"""Account labelling: evidence of six behaviours, lowest rank wins.

Ranks, lowest first: 0 mint (the issuing account), 1 dao (fund list),
2 contract, 3 miner, 4 uncle, 5 user.  Every evidence operator returns
``(address string, rank int)`` rows.  Addresses match as exact text.

The transfer-role evidence (ranks 2-5) comes from one pass over the transfers:
each row proposes at most one rank for its sender and one for its receiver,
and a single aggregation keeps the lowest rank per address.  Partial
aggregation collapses hot addresses (a mining pool receiving a large share
of all fee rows) inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.joins import fits_broadcast, hot_keys, lookup_both, lookup_join
from flowscope.operators.ledger import account_set, block_miners, contract_addresses, dao_addresses

# Account type names in rank order (rank 0 first).
ACCOUNT_TYPES = ("mint", "dao", "contract", "miner", "uncle", "user")
RANK_MINT, RANK_DAO, RANK_CONTRACT, RANK_MINER, RANK_UNCLE, RANK_USER = range(6)


def type_hierarchy(spark: SparkSession) -> DataFrame:
    """The six account types with their ranks: ``(user_type, rank)``."""
    return spark.createDataFrame([(name, rank) for rank, name in enumerate(ACCOUNT_TYPES)],
                                 "user_type string, rank int")


def rank_name(rank: Column) -> Column:
    """Account type name for a rank column (NULL stays NULL)."""
    # An array of constants alone would give a name for a NULL rank.
    return F.when(rank.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in ACCOUNT_TYPES]), rank + 1))


def _typed(t: str) -> Column:
    return F.col("transfer_type") == t


def sender_rank() -> Column:
    """Rank a transfer proposes for its sender (NULL when none)."""
    depth = F.col("depth")
    return (F.when(_typed("CREATION") & (depth > 0), F.lit(RANK_CONTRACT))
            .when(_typed("SELFDESTRUCT"), F.lit(RANK_CONTRACT))
            .when(_typed("CREATION") & (depth == 0), F.lit(RANK_USER))
            .when(_typed("FEE"), F.lit(RANK_USER)))


def receiver_rank() -> Column:
    """Rank a transfer proposes for its receiver (NULL when none)."""
    depth = F.col("depth")
    return (F.when(_typed("CREATION") & (depth == 0), F.lit(RANK_CONTRACT))
            .when(_typed("FEE"), F.lit(RANK_MINER))
            .when(_typed("UNCLE"), F.lit(RANK_UNCLE))
            .when(_typed("SELFDESTRUCT"), F.lit(RANK_USER)))


def role_evidence(transfers: DataFrame) -> DataFrame:
    """Sender and receiver evidence of ranks 2-5 from one pass: ``(address, rank)``, may repeat."""
    roles = (transfers.where(F.col("transfer_type").isin("CREATION", "SELFDESTRUCT", "FEE", "UNCLE"))
             .select(F.explode(F.array(
                 F.struct(F.col("from_account").alias("address"), sender_rank().alias("rank")),
                 F.struct(F.col("to_account").alias("address"), receiver_rank().alias("rank"))))
                 .alias("e"))
             .select("e.address", "e.rank"))
    return roles.where(F.col("address").isNotNull() & F.col("rank").isNotNull())


def _distinct_rank(addresses: DataFrame, rank: int) -> DataFrame:
    return (addresses.where(F.col("address").isNotNull())
            .select("address", F.lit(rank).alias("rank")).distinct())


def label_mint(transfers: DataFrame) -> DataFrame:
    """Rank 0: the smallest non-null sender of MINED rows; no row when there is none."""
    mint = (transfers.where(_typed("MINED") & F.col("from_account").isNotNull())
            .agg(F.min("from_account").alias("address")))
    return mint.where(F.col("address").isNotNull()).select("address", F.lit(RANK_MINT).alias("rank"))


def label_dao(dao_accounts: DataFrame) -> DataFrame:
    """Rank 1: every address of the fund list, both columns."""
    return _distinct_rank(dao_addresses(dao_accounts), RANK_DAO)


def label_contracts(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rank 2: recorded contract addresses, depth-0 creation receivers,
    nested creation senders and self-destruct senders."""
    roles = role_evidence(transfers).where(F.col("rank") == RANK_CONTRACT).select("address")
    return _distinct_rank(roles.unionByName(contract_addresses(transactions)), RANK_CONTRACT)


def label_miners(transfers: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rank 3: block miners and receivers of fees (receivers of MINED rows do not count)."""
    fees = transfers.where(_typed("FEE")).select(F.col("to_account").alias("address"))
    return _distinct_rank(fees.unionByName(block_miners(blocks)), RANK_MINER)


def label_uncles(transfers: DataFrame) -> DataFrame:
    """Rank 4: receivers of uncle rewards."""
    return _distinct_rank(transfers.where(_typed("UNCLE")).select(F.col("to_account").alias("address")),
                          RANK_UNCLE)


def label_users(transfers: DataFrame) -> DataFrame:
    """Rank 5: depth-0 contract creators, self-destruct beneficiaries and fee payers."""
    senders = transfers.where((_typed("CREATION") & (F.col("depth") == 0)) | _typed("FEE")) \
        .select(F.col("from_account").alias("address"))
    receivers = transfers.where(_typed("SELFDESTRUCT")).select(F.col("to_account").alias("address"))
    return _distinct_rank(senders.unionByName(receivers), RANK_USER)


def all_evidence(transfers: DataFrame, blocks: DataFrame, transactions: DataFrame,
                 dao_accounts: DataFrame) -> DataFrame:
    """Every evidence row of ranks 0-5, repeats allowed: ``(address, rank)``."""
    mint = label_mint(transfers)
    dao = dao_addresses(dao_accounts).select("address", F.lit(RANK_DAO).alias("rank"))
    recorded = contract_addresses(transactions).select("address", F.lit(RANK_CONTRACT).alias("rank"))
    miners = blocks.select(F.col("miner").alias("address"), F.lit(RANK_MINER).alias("rank"))
    return (mint.unionByName(dao).unionByName(recorded).unionByName(miners)
            .unionByName(role_evidence(transfers))
            .where(F.col("address").isNotNull()))


def account_types(evidence: DataFrame) -> DataFrame:
    """Lowest rank per address, named: ``(address, user_type)``."""
    return (evidence.groupBy("address").agg(F.min("rank").alias("rank"))
            .select("address", rank_name(F.col("rank")).alias("user_type")))


def label_counts(types: DataFrame) -> DataFrame:
    """Number of labelled addresses per account type, ascending."""
    return (types.groupBy("user_type").agg(F.count(F.lit(1)).alias("num_addresses"))
            .orderBy("num_addresses", "user_type"))


def label_coverage(types: DataFrame, transfers: DataFrame) -> DataFrame:
    """Labelled addresses against ledger addresses, in one full outer join on address.

    ``coverage_pct`` counts every label (it can pass 100 because fund-list or
    miner addresses may never transact); ``matched_pct`` counts only labelled
    addresses that occur in the ledger.
    """
    labelled = types.select("address", F.lit(True).alias("_l"))
    accounts = account_set(transfers).select("address", F.lit(True).alias("_a"))
    both = labelled.join(accounts, "address", "full")
    counts = both.agg(F.count("_l").alias("num_labelled"), F.count("_a").alias("num_accounts"),
                      F.count(F.when(F.col("_l") & F.col("_a"), 1)).alias("_matched"))
    n = F.col("num_accounts")
    return counts.select(
        "num_labelled", "num_accounts",
        F.when(n > 0, F.lit(100.0) * F.col("num_labelled") / n).alias("coverage_pct"),
        F.when(n > 0, F.lit(100.0) * F.col("_matched") / n).alias("matched_pct"))


def typed_transfers(transfers: DataFrame, types: DataFrame, types_bounded: bool = False,
                    sender_types: bool = True, times: bool = False) -> DataFrame:
    """Every transfer with the account types of both ends and its calendar date.

    ``types`` is broadcast when its checked size allows (``types_bounded``
    means the caller already knows it is small).  Otherwise each lookup is a
    :func:`lookup_join`: hot addresses (a pool receiving a large share of
    all fees, an exchange wallet) are joined against a broadcast of their
    few type rows and only the rest is shuffled.  With
    ``sender_types=False`` only the receiver is looked up and ``from_type``
    is NULL, which saves a join where the sender type is unused.  With
    ``times`` the time ``ts`` is kept beside the date.
    """
    small = types_bounded or fits_broadcast(types)
    receivers = (types.select(F.col("address").alias("_to"), F.col("user_type").alias("to_type")), "to_account", "_to")
    if sender_types:
        senders = (types.select(F.col("address").alias("_from"), F.col("user_type").alias("from_type")), "from_account", "_from")
        typed = lookup_both(transfers, senders, receivers, "left", small)
    else:
        hot = None if small else hot_keys(transfers, "to_account")["to_account"]
        typed = lookup_join(transfers.withColumn("from_type", F.lit(None).cast("string")), *receivers, "left", small, hot)
    return (typed
            .select(F.to_date("ts").alias("date"), "block_num", "tid", "transfer_type", "from_type",
                    "from_account", "to_account", "to_type", "value", *(["ts"] if times else [])))
