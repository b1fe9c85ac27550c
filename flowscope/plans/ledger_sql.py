"""Reference SQL (DuckDB dialect) for the ledger jobs, used to test them.

Each constant computes one job's result directly from the raw tables,
registered as views under their table names.  The SQL follows the rules in
the job docstrings literally (row-number windows, IN subqueries, row
multiplying joins) rather than the Spark plans, so the two are independent.
The jobs that need an eigendecomposition have no SQL form and are tested
against NumPy instead.
"""

# Cleaned transfers, the shared start of every ledger query.
_TRANSFERS = r"""
hexed AS (
  SELECT *, ltrim(substr(value, 3), '0') AS digits,
         starts_with(value, '0x') AS has_prefix,
         regexp_full_match(coalesce(value, ''), '0x[0-9a-fA-F]+') AS well_formed,
         split_part(timestamp, ' ', 1) || ' ' || split_part(timestamp, ' ', 2) AS head
  FROM ledger_transfers),
wei AS (
  SELECT *, CASE
      WHEN NOT well_formed THEN NULL
      WHEN length(digits) = 0 THEN 0::DECIMAL(38,0)
      WHEN length(digits) <= 16 THEN ('0x' || digits)::UBIGINT::DECIMAL(38,0)
      WHEN length(digits) <= 32 THEN try_cast(
          ('0x' || left(digits, length(digits) - 16))::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
          + ('0x' || right(digits, 16))::UBIGINT::UHUGEINT AS DECIMAL(38,0))
      END AS wei_exact
  FROM hexed),
transfers AS (
  SELECT coalesce(block_number, 0)::BIGINT AS block_num, depth, from_address AS from_account,
         coalesce(CASE WHEN regexp_full_match(coalesce(head, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_cast(head AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS ts,
         to_address AS to_account, transaction_hash AS tid, type AS transfer_type,
         CASE WHEN has_prefix AND well_formed THEN wei_exact::DOUBLE / 1e18
              WHEN has_prefix THEN NULL ELSE 0.0 END AS value
  FROM wei)"""

_ACCOUNT_TYPES = _TRANSFERS + r""",
evidence AS (
  SELECT min(from_account) AS address, 0 AS rank FROM transfers
    WHERE transfer_type = 'MINED' AND from_account IS NOT NULL HAVING count(*) > 0
  UNION ALL SELECT trim(address), 1 FROM dao_accounts WHERE trim(address) <> 'address' AND trim(address) <> ''
  UNION ALL SELECT trim(extra_balance_account), 1 FROM dao_accounts
    WHERE trim(address) <> 'address' AND trim(extra_balance_account) <> ''
  UNION ALL SELECT contract_address, 2 FROM ledger_transactions WHERE contract_address <> ''
  UNION ALL SELECT to_account, 2 FROM transfers WHERE transfer_type = 'CREATION' AND depth = 0
  UNION ALL SELECT from_account, 2 FROM transfers WHERE transfer_type = 'CREATION' AND depth > 0
  UNION ALL SELECT from_account, 2 FROM transfers WHERE transfer_type = 'SELFDESTRUCT'
  UNION ALL SELECT miner, 3 FROM ledger_blocks
  UNION ALL SELECT to_account, 3 FROM transfers WHERE transfer_type = 'FEE'
  UNION ALL SELECT to_account, 4 FROM transfers WHERE transfer_type = 'UNCLE'
  UNION ALL SELECT from_account, 5 FROM transfers WHERE transfer_type = 'CREATION' AND depth = 0
  UNION ALL SELECT to_account, 5 FROM transfers WHERE transfer_type = 'SELFDESTRUCT'
  UNION ALL SELECT from_account, 5 FROM transfers WHERE transfer_type = 'FEE'),
account_types AS (
  SELECT address, ['mint', 'dao', 'contract', 'miner', 'uncle', 'user'][min(rank) + 1] AS user_type
  FROM evidence WHERE address IS NOT NULL GROUP BY address),
typed AS (
  SELECT CAST(t.ts AS DATE) AS date, t.block_num, t.tid, t.transfer_type, f.user_type AS from_type,
         t.from_account, t.to_account, r.user_type AS to_type, t.value
  FROM transfers t LEFT JOIN account_types f ON t.from_account = f.address
                   LEFT JOIN account_types r ON t.to_account = r.address)"""

_EDGES = _ACCOUNT_TYPES + r""",
free_tids AS (
  SELECT DISTINCT tid FROM transfers WHERE tid IS NOT NULL
  EXCEPT SELECT tid FROM transfers WHERE transfer_type IN ('TRANSFER', 'SELFDESTRUCT', 'CREATION')),
peer AS (
  SELECT * FROM typed
  WHERE tid IN (SELECT tid FROM free_tids) AND transfer_type <> 'FEE'
    AND value > 1e-17 AND value < 1e17 AND to_type IS NOT NULL AND to_type NOT IN ('contract', 'mint')),
edges AS (
  SELECT date, tid, from_account, to_account, total AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY date NULLS FIRST, from_account NULLS FIRST,
                                 to_account NULLS FIRST) AS rn,
           sum(value) OVER (PARTITION BY tid) AS total
    FROM peer) WHERE rn = 1),
stats AS (
  SELECT from_account AS account, count(DISTINCT tid) AS num_transactions, min(date) AS first_date,
         max(date) AS last_date, CAST(max(date) - min(date) AS INTEGER) AS days_elapsed,
         sum(value) AS value_sent
  FROM edges GROUP BY from_account),
lt AS (SELECT account, num_transactions, days_elapsed FROM stats
       WHERE num_transactions > 100 AND days_elapsed > 250),
au AS (SELECT * FROM (
         SELECT account, num_transactions,
                CAST(row_number() OVER (ORDER BY num_transactions DESC, account NULLS FIRST) AS INTEGER) AS rank
         FROM stats) WHERE rank <= 1000),
core_edges AS (
  SELECT 'LT' AS core, * FROM edges
    WHERE from_account IN (SELECT account FROM lt) AND to_account IN (SELECT account FROM lt)
  UNION ALL
  SELECT 'AU' AS core, * FROM edges
    WHERE from_account IN (SELECT account FROM au) AND to_account IN (SELECT account FROM au)),
node_index AS (
  SELECT address, CAST(row_number() OVER (ORDER BY address DESC) - 1 AS BIGINT) AS idx FROM (
    SELECT from_account AS address FROM core_edges UNION SELECT to_account FROM core_edges)
  WHERE address IS NOT NULL),
encoded AS (
  SELECT c.core, c.date, c.tid, f.idx AS from_id, t.idx AS to_id, c.value
  FROM core_edges c LEFT JOIN node_index f ON c.from_account = f.address
                    LEFT JOIN node_index t ON c.to_account = t.address),
daily AS (
  SELECT core, date, from_id, to_id, count(*) AS num_transactions FROM encoded
  GROUP BY core, date, from_id, to_id)"""

_MATRIX = _EDGES + r""",
extent AS (
  SELECT CAST(max(greatest(from_id, to_id)) + 1 AS BIGINT) AS num_nodes, min(date) AS first_date,
         max(date) AS last_date, CAST(max(date) - min(date) + 1 AS INTEGER) AS num_days,
         CAST((max(greatest(from_id, to_id)) + 1) * (max(greatest(from_id, to_id)) + 1) AS BIGINT) AS num_cells
  FROM daily),
spine AS (
  SELECT CAST(d - (SELECT first_date FROM extent) AS INTEGER) AS day_idx, CAST(d AS DATE) AS date
  FROM (SELECT unnest(generate_series((SELECT first_date FROM extent)::TIMESTAMP,
                                      (SELECT last_date FROM extent)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d)),
cells AS (
  SELECT core, date, from_id * (SELECT num_nodes FROM extent) + to_id AS col,
         CAST(num_transactions AS BIGINT) AS value
  FROM daily),
columns AS (
  SELECT CAST(row_number() OVER (ORDER BY col) - 1 AS BIGINT) AS col_idx, col,
         CAST(col // (SELECT num_nodes FROM extent) AS BIGINT) AS from_id,
         CAST(col % (SELECT num_nodes FROM extent) AS BIGINT) AS to_id
  FROM (SELECT col FROM cells GROUP BY col HAVING sum(value) <> 0)),
normalized AS (
  SELECT core, date, col, value / sum(value) OVER (PARTITION BY core, date) AS value FROM cells)"""

_PRICE = r"""
price AS (
  SELECT DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS date, avg(high) AS high, avg(low) AS low,
         (avg(high) + avg(low)) / 2 AS average
  FROM price_candles GROUP BY 1)"""

LEDGER_INGEST = "WITH " + _TRANSFERS + "\nSELECT * FROM transfers"

WEI_VALUES = "WITH " + _TRANSFERS + """
SELECT transaction_hash, type, value,
       CASE WHEN has_prefix THEN wei_exact ELSE 0::DECIMAL(38,0) END AS wei FROM wei"""

BLOCK_MINERS = "SELECT DISTINCT miner AS address FROM ledger_blocks WHERE miner IS NOT NULL"

CONTRACT_ADDRESSES = "SELECT contract_address AS address FROM ledger_transactions WHERE contract_address <> ''"

LEDGER_DATE_RANGE = "WITH " + _TRANSFERS + """
SELECT min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date FROM transfers WHERE block_num > 0"""

DISTINCT_TRANSACTIONS = "WITH " + _TRANSFERS + "\nSELECT count(DISTINCT tid) AS num_transactions FROM transfers"

DISTINCT_ACCOUNTS = "WITH " + _TRANSFERS + """
SELECT count(DISTINCT a) AS num_accounts FROM (
  SELECT from_account AS a FROM transfers UNION ALL SELECT to_account FROM transfers)"""

ISSUED_SUPPLY = "WITH " + _TRANSFERS + """
SELECT from_account, sum(value) AS total_value FROM transfers
WHERE transfer_type IN ('GENESIS', 'MINED', 'UNCLE') GROUP BY from_account"""

TRANSFER_TYPE_PROFILE = "WITH " + _TRANSFERS + """
SELECT transfer_type, count(value) AS num_values, count(DISTINCT from_account) AS num_senders,
       max(value) AS max_value, min(value) AS min_value
FROM transfers GROUP BY transfer_type"""

CREATION_DEPTH_PROFILE = "WITH " + _TRANSFERS + """
SELECT depth, max(value) AS max_value, min(value) AS min_value, count(value) AS num_values,
       count(DISTINCT from_account) AS num_senders, count(DISTINCT to_account) AS num_receivers
FROM transfers WHERE transfer_type = 'CREATION' GROUP BY depth"""

NESTED_CREATION_TARGETS = "WITH " + _TRANSFERS + """
SELECT to_account, count(*) AS num_rows FROM transfers
WHERE transfer_type = 'CREATION' AND depth > 0 GROUP BY to_account"""

ACCOUNT_HISTORY = "WITH " + _TRANSFERS + """,
busiest AS (
  SELECT a FROM (SELECT from_account AS a FROM transfers UNION ALL SELECT to_account FROM transfers)
  WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a LIMIT 1)
SELECT * FROM transfers WHERE from_account IN (SELECT a FROM busiest) OR to_account IN (SELECT a FROM busiest)"""

LABEL_MINT = "WITH " + _ACCOUNT_TYPES + "\nSELECT address, rank FROM evidence WHERE rank = 0"

LABEL_DAO = "WITH " + _ACCOUNT_TYPES + "\nSELECT DISTINCT address, rank FROM evidence WHERE rank = 1"

LABEL_CONTRACTS = "WITH " + _ACCOUNT_TYPES + \
    "\nSELECT DISTINCT address, rank FROM evidence WHERE rank = 2 AND address IS NOT NULL"

LABEL_MINERS = "WITH " + _ACCOUNT_TYPES + \
    "\nSELECT DISTINCT address, rank FROM evidence WHERE rank = 3 AND address IS NOT NULL"

LABEL_UNCLES = "WITH " + _ACCOUNT_TYPES + \
    "\nSELECT DISTINCT address, rank FROM evidence WHERE rank = 4 AND address IS NOT NULL"

LABEL_USERS = "WITH " + _ACCOUNT_TYPES + \
    "\nSELECT DISTINCT address, rank FROM evidence WHERE rank = 5 AND address IS NOT NULL"

ACCOUNT_TYPES = "WITH " + _ACCOUNT_TYPES + "\nSELECT * FROM account_types"

LABEL_COUNTS = "WITH " + _ACCOUNT_TYPES + """
SELECT user_type, count(*) AS num_addresses FROM account_types GROUP BY user_type"""

LABEL_COVERAGE = "WITH " + _ACCOUNT_TYPES + """,
accounts AS (SELECT from_account AS address FROM transfers WHERE from_account IS NOT NULL
             UNION SELECT to_account FROM transfers WHERE to_account IS NOT NULL),
n AS (SELECT (SELECT count(*) FROM account_types) AS num_labelled,
             (SELECT count(*) FROM accounts) AS num_accounts,
             (SELECT count(*) FROM account_types WHERE address IN (SELECT address FROM accounts)) AS matched)
SELECT num_labelled, num_accounts,
       CASE WHEN num_accounts > 0 THEN 100.0 * num_labelled / num_accounts END AS coverage_pct,
       CASE WHEN num_accounts > 0 THEN 100.0 * matched / num_accounts END AS matched_pct
FROM n"""

TYPED_TRANSFERS = "WITH " + _ACCOUNT_TYPES + "\nSELECT * FROM typed"

CONTRACT_FREE_TIDS = "WITH " + _EDGES + "\nSELECT tid FROM free_tids"

PEER_TRANSFERS = "WITH " + _EDGES + "\nSELECT * FROM peer"

AMBIGUOUS_TIDS = "WITH " + _ACCOUNT_TYPES + """
SELECT tid, count(DISTINCT from_account) AS num_senders, count(DISTINCT to_account) AS num_receivers
FROM typed WHERE tid IS NOT NULL GROUP BY tid
HAVING count(DISTINCT from_account) > 1 OR count(DISTINCT to_account) > 1"""

PEER_EDGES = "WITH " + _EDGES + "\nSELECT * FROM edges"

SUBGRAPH_RETENTION = "WITH " + _EDGES + """,
n AS (SELECT (SELECT count(*) FROM edges) AS e,
             (SELECT count(DISTINCT tid) FROM transfers) AS t,
             (SELECT count(DISTINCT a) FROM (SELECT from_account AS a FROM edges
                                            UNION ALL SELECT to_account FROM edges)) AS ea,
             (SELECT count(DISTINCT a) FROM (SELECT from_account AS a FROM transfers
                                            UNION ALL SELECT to_account FROM transfers)) AS ta)
SELECT CASE WHEN t > 0 THEN 100.0 * e / t END AS pct_transactions,
       CASE WHEN ta > 0 THEN 100.0 * ea / ta END AS pct_accounts FROM n"""

SENDER_STATS = "WITH " + _EDGES + "\nSELECT * FROM stats"

LONG_TERM_MEMBERS = "WITH " + _EDGES + "\nSELECT * FROM lt"

MOST_ACTIVE_MEMBERS = "WITH " + _EDGES + "\nSELECT * FROM au"

CORE_EDGES = "WITH " + _EDGES + "\nSELECT * FROM core_edges"

CORE_SIZE = "WITH " + _EDGES + """
SELECT c.core, count(*) AS num_transactions,
       (SELECT count(DISTINCT a) FROM (SELECT core AS k, from_account AS a FROM core_edges
                                       UNION ALL SELECT core, to_account FROM core_edges) WHERE k = c.core)
         AS num_nodes,
       count(DISTINCT (from_account, to_account)) AS num_pairs
FROM core_edges c GROUP BY c.core"""

NODE_INDEX = "WITH " + _EDGES + "\nSELECT * FROM node_index"

ENCODE_EDGES = "WITH " + _EDGES + "\nSELECT * FROM encoded"

CORE_DAILY_EDGES = "WITH " + _EDGES + "\nSELECT * FROM daily"

SNAPSHOT_EXTENT = "WITH " + _MATRIX + "\nSELECT * FROM extent"

DAY_SPINE = "WITH " + _MATRIX + "\nSELECT * FROM spine"

SNAPSHOT_MATRIX = "WITH " + _MATRIX + "\nSELECT * FROM cells"

PRUNE_EMPTY_COLUMNS = "WITH " + _MATRIX + "\nSELECT * FROM columns"

ROW_NORMALIZE = "WITH " + _MATRIX + "\nSELECT * FROM normalized"

CENTER_COLUMNS = "WITH " + _MATRIX + """,
cores AS (SELECT unnest(['LT', 'AU']) AS core),
grid AS (SELECT k.core, s.day_idx, s.date, c.col_idx, c.col FROM cores k, spine s, columns c),
filled AS (
  SELECT g.core, g.date, g.col_idx, coalesce(n.value, 0.0) AS p
  FROM grid g LEFT JOIN normalized n ON n.core = g.core AND n.date = g.date AND n.col = g.col)
SELECT core, date, col_idx, p - sum(p) OVER (PARTITION BY core, col_idx) / (SELECT num_days FROM extent) AS value
FROM filled"""

DAILY_PRICE = "WITH " + _PRICE + "\nSELECT * FROM price"

ALIGN_PRICE = "WITH " + _MATRIX + "," + _PRICE + """
SELECT s.day_idx, s.date, coalesce(p.average, 1.0) AS price
FROM spine s LEFT JOIN price p ON s.date = p.date"""

DEMEAN_PRICE = "WITH " + _MATRIX + "," + _PRICE + """,
aligned AS (SELECT s.date, coalesce(p.average, 1.0) AS price FROM spine s LEFT JOIN price p ON s.date = p.date)
SELECT date, price, price - (SELECT avg(price) FROM aligned) AS demeaned FROM aligned"""

DAILY_SUPPLY = "WITH " + _TRANSFERS + """,
per_day AS (
  SELECT CAST(ts AS DATE) AS date, count(*) AS num_rewards, sum(value) AS issued FROM transfers
  WHERE transfer_type IN ('GENESIS', 'MINED', 'UNCLE') GROUP BY 1)
SELECT date, num_rewards, issued, sum(issued) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS cumulative_supply
FROM per_day"""

DAILY_PEER_ACTIVITY = "WITH " + _EDGES + """
SELECT date, count(*) AS num_transactions, count(DISTINCT from_account) AS num_senders,
       count(DISTINCT to_account) AS num_receivers, sum(value) AS value_moved
FROM edges GROUP BY date"""

_DAILY_AMOUNTS = """,
amounts AS (
  SELECT from_address, to_address, CASE WHEN has_prefix THEN coalesce(wei_exact, 0) ELSE 0 END AS wei,
         CAST(coalesce(CASE WHEN regexp_full_match(coalesce(head, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_cast(head AS TIMESTAMP) END, TIMESTAMP '1970-01-01 00:00:00') AS DATE) AS date
  FROM wei),
daily AS (
  SELECT account, date, sum(received) AS received, sum(sent) AS sent FROM (
    SELECT from_address AS account, date, 0 AS received, wei AS sent FROM amounts
    UNION ALL SELECT to_address, date, wei, 0 FROM amounts)
  WHERE account IS NOT NULL GROUP BY ALL)"""

ACCOUNT_BALANCES = "WITH " + _TRANSFERS + _DAILY_AMOUNTS + """
SELECT account, date, received, sent, sum(received - sent) OVER (PARTITION BY account ORDER BY date) AS balance
FROM daily"""

LEDGER_RECONCILIATION = """
WITH numbers AS (
  SELECT block_number FROM ledger_blocks UNION SELECT block_number FROM ledger_transactions
  UNION SELECT block_number FROM ledger_transfers),
stated AS (SELECT block_number, max(transaction_count) AS n, max(miner) AS miner FROM ledger_blocks GROUP BY ALL),
listed AS (SELECT block_number, count(DISTINCT transaction_hash) AS n FROM ledger_transactions GROUP BY ALL),
moved AS (SELECT block_number, count(DISTINCT transaction_hash) AS n FROM ledger_transfers
          WHERE type IN ('TRANSACTION', 'CREATION') GROUP BY ALL),
compared AS (
  SELECT block_number, s.n AS stated_transactions, coalesce(l.n, 0) AS listed_transactions,
         coalesce(m.n, 0) AS moved_transactions,
         CASE WHEN s.block_number IS NOT NULL THEN (s.block_number, s.miner) IN (
           SELECT (block_number, to_address) FROM ledger_transfers WHERE type = 'MINED' AND block_number IS NOT NULL)
         END AS miner_rewarded
  FROM numbers LEFT JOIN stated s USING (block_number) LEFT JOIN listed l USING (block_number)
  LEFT JOIN moved m USING (block_number)
  WHERE block_number IS NOT NULL)
SELECT *, coalesce(stated_transactions = listed_transactions AND listed_transactions = moved_transactions
                   AND miner_rewarded, false) AS agrees
FROM compared"""

TRANSFER_PRICES = "WITH " + _TRANSFERS + """,
candles AS (
  SELECT DISTINCT make_timestamp(date * 1000000) AS candle_time, (high + low) / 2 AS price FROM price_candles)
SELECT t.ts, t.tid, t.transfer_type, t.from_account, t.to_account, t.value, c.candle_time, c.price,
       t.value * c.price AS worth
FROM transfers t ASOF LEFT JOIN candles c ON t.ts >= c.candle_time"""

MONEY_CYCLES = "WITH " + _EDGES + """,
kept AS (
  SELECT t.tid, min(t.ts) AS ts FROM transfers t JOIN (
    SELECT DISTINCT tid, date, transfer_type, from_account, to_account, value FROM peer) p
  ON t.tid = p.tid AND CAST(t.ts AS DATE) = p.date AND t.transfer_type = p.transfer_type AND t.value = p.value
     AND t.from_account IS NOT DISTINCT FROM p.from_account AND t.to_account = p.to_account
  WHERE t.ts <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY t.tid),
timed AS (
  SELECT e.from_account, e.to_account, k.ts FROM edges e JOIN kept k USING (tid) WHERE e.from_account <> e.to_account),
found AS (
  SELECT a.from_account AS first_account, b.from_account AS second_account, c.from_account AS third_account,
         a.ts AS first_start, min(c.ts) AS third, a.tid
  FROM (SELECT row_number() OVER () AS tid, * FROM timed) a
  JOIN timed b ON b.from_account = a.to_account AND b.ts BETWEEN a.ts AND a.ts + INTERVAL 24 HOUR
  JOIN timed c ON c.from_account = b.to_account AND c.to_account = a.from_account
              AND c.ts BETWEEN b.ts AND a.ts + INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT first_account, second_account, third_account, count(*) AS num_starts, min(first_start) AS first_start,
       CAST(min(epoch(third) - epoch(first_start)) AS BIGINT) AS fastest_seconds
FROM found GROUP BY ALL"""

TYPE_ACTIVITY = "WITH " + _ACCOUNT_TYPES + r"""
SELECT user_type, rank,
       (SELECT count(*) FROM typed WHERE from_type = user_type) AS num_sent,
       (SELECT coalesce(sum(value), 0) FROM typed WHERE from_type = user_type) AS value_sent,
       (SELECT count(*) FROM typed WHERE to_type = user_type) AS num_received,
       (SELECT coalesce(sum(value), 0) FROM typed WHERE to_type = user_type) AS value_received
FROM (VALUES ('mint', 0), ('dao', 1), ('contract', 2), ('miner', 3), ('uncle', 4), ('user', 5)) AS t(user_type, rank)"""

# Type, balance and last date of every account after all transfers.
ACCOUNTS_AT_THE_END = "WITH " + _ACCOUNT_TYPES + _DAILY_AMOUNTS + """,
held AS (SELECT account, sum(received - sent) AS balance, max(date) AS last_date FROM daily GROUP BY account)
SELECT coalesce(account, address) AS account, user_type, coalesce(balance, 0) AS balance, last_date
FROM account_types FULL JOIN held ON address = account"""
