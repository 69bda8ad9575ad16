-- Each courier-month's payout and reward shared among its orders, in whole cents.
WITH g AS (
    SELECT d.courier_id, year(d.order_ts) AS y, month(d.order_ts) AS m, count(*) AS n,
           sum(d.sum) AS total, sum(d.rate) AS rates, sum(d.tip_sum) AS tips
    FROM dds_deliveries d JOIN dds_couriers c ON d.courier_id = c._id
    GROUP BY ALL
), r AS (
    SELECT *, CAST(sign(rates) * ((2000 * abs(rates) + n) // (2 * n)) AS DECIMAL(18,3)) * 0.001 AS rating FROM g
), f AS (
    SELECT *, CAST(CASE WHEN rating < 4 THEN 0.95 WHEN rating < 4.5 THEN 0.93 WHEN rating < 4.9 THEN 0.92 ELSE 0.90 END AS DECIMAL(3,2)) AS factor
    FROM r
), o AS (
    SELECT d.id, d.order_id, f.courier_id, f.y, f.m, f.factor,
           d.sum * f.factor AS payout, d.sum * f.factor + d.tip_sum * 0.95 AS reward,
           100 * round(f.total * f.factor, 2) AS payout_cents, 100 * round(f.total * f.factor + f.tips * 0.95, 2) AS reward_cents
    FROM dds_deliveries d JOIN f ON d.courier_id = f.courier_id AND year(d.order_ts) = f.y AND month(d.order_ts) = f.m
), c AS (
    SELECT *, floor(100 * payout) AS p, floor(100 * reward) AS w FROM o
), s AS (
    SELECT *, payout_cents - sum(p) OVER all_orders AS p_missing, reward_cents - sum(w) OVER all_orders AS w_missing,
           row_number() OVER (PARTITION BY courier_id, y, m ORDER BY 100 * payout - p DESC, id) AS p_rank,
           row_number() OVER (PARTITION BY courier_id, y, m ORDER BY 100 * reward - w DESC, id) AS w_rank
    FROM c WINDOW all_orders AS (PARTITION BY courier_id, y, m)
)
SELECT id, order_id, courier_id, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month, factor AS payout_factor,
       CAST((p + CAST(p_rank <= p_missing AS INTEGER)) * 0.01 AS DECIMAL(14,2)) AS order_payout,
       CAST((w + CAST(w_rank <= w_missing AS INTEGER)) * 0.01 AS DECIMAL(14,2)) AS order_reward
FROM s
