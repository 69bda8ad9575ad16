-- Three independent summaries: deliveries by month number, by courier, and the
-- months in which each courier delivered.  Ratings round half away from zero.
WITH known AS (
    SELECT courier_id, name, order_ts, rate, "sum" AS amount, tip_sum
    FROM dds_deliveries INNER JOIN dds_couriers ON _id = courier_id
),
by_month AS (
    SELECT month(order_ts) AS m, count(*) AS orders, sum(amount) AS total FROM known GROUP BY m
),
by_courier AS (
    SELECT courier_id, any_value(name) AS name, sum(amount) AS earned, sum(tip_sum) AS tips,
           CAST(round(CAST(sum(rate) AS DECIMAL(18,0)) / count(rate), 3) AS DECIMAL(6,3)) AS rating
    FROM known GROUP BY courier_id
),
paid AS (
    SELECT *, earned * CASE WHEN rating >= 4.9 THEN 0.90 WHEN rating >= 4.5 THEN 0.92
                            WHEN rating >= 4 THEN 0.93 ELSE 0.95 END AS payout
    FROM by_courier
),
active AS (SELECT DISTINCT courier_id, year(order_ts) AS y, month(order_ts) AS m FROM known)
SELECT courier_id, name AS courier_name, y::INTEGER AS settlement_year, m::INTEGER AS settlement_month,
       orders::INTEGER AS orders_count,
       round(total, 2)::DECIMAL(14,2) AS orders_total_sum,
       round(rating, 2)::DECIMAL(14,2) AS rate_avg,
       round(total * 0.25, 2)::DECIMAL(14,2) AS order_processing_fee,
       round(payout, 2)::DECIMAL(14,2) AS courier_order_sum,
       round(tips, 2)::DECIMAL(14,2) AS courier_tips_sum,
       round(payout + tips * 0.95, 2)::DECIMAL(14,2) AS courier_reward_sum
FROM active JOIN paid USING (courier_id) JOIN by_month USING (m)
