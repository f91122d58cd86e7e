-- Shares are percentages. Limits count to six decimal places, and the views round each measure to
-- six in the direction that makes its comparison exact.

CREATE OR REPLACE TEMPORARY FUNCTION group_margin_period(day_count INT DEFAULT 200)
RETURNS TABLE
COMMENT 'Margin per customer and group over the last days up to the analysis date'
RETURN SELECT customer_id, group_id, (paid - cost)::DECIMAL(30, 12) AS group_margin FROM (
    SELECT customer_id, group_id, sum(if(counts, group_summ_paid, NULL))::DECIMAL(37, 12) AS paid,
           sum(if(counts, group_cost, NULL))::DECIMAL(37, 12) AS cost
    FROM (SELECT *, transaction_datetime >= as_of - make_dt_interval(day_count) AS counts
          FROM retail_history WHERE group_id IS NOT NULL)
    GROUP BY customer_id, group_id HAVING bool_or(discounted)
);

CREATE OR REPLACE TEMPORARY FUNCTION group_margin_last_n(purchase_count INT DEFAULT 100)
RETURNS TABLE
COMMENT 'Margin per customer and group over the last history rows, and over the last transactions'
RETURN WITH recent AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY place, group_id NULLS LAST) AS row_no
    FROM (SELECT *, dense_rank() OVER (PARTITION BY customer_id
              ORDER BY transaction_datetime DESC, transaction_id DESC) AS place
          FROM retail_history)
    WHERE place <= purchase_count
),
parts AS (
    SELECT customer_id, group_id, false AS listed, row_no <= purchase_count AS by_row,
           group_summ_paid AS paid, group_cost AS cost
    FROM recent
    UNION ALL
    SELECT customer_id, group_id, true, NULL, NULL, NULL FROM retail_groups
)
SELECT customer_id, group_id, (row_paid - row_cost)::DECIMAL(30, 12) AS group_margin,
       (paid - cost)::DECIMAL(30, 12) AS group_margin_spec
FROM (
    SELECT customer_id, group_id,
           sum(paid)::DECIMAL(37, 12) AS paid,
           sum(if(by_row, paid, NULL))::DECIMAL(37, 12) AS row_paid,
           sum(cost)::DECIMAL(37, 12) AS cost,
           sum(if(by_row, cost, NULL))::DECIMAL(37, 12) AS row_cost
    FROM parts GROUP BY customer_id, group_id HAVING bool_or(listed)
);

CREATE OR REPLACE TEMPORARY FUNCTION groups_view(
    margin_method STRING DEFAULT 'all', day_count INT DEFAULT 200, purchase_count INT DEFAULT 100)
RETURNS TABLE
COMMENT 'How customers buy groups. The margin is by period, by transaction or else of all history'
RETURN SELECT * FROM retail_groups WHERE (margin_method IN ('period', 'transaction')) IS NOT TRUE
UNION ALL
SELECT * FROM (SELECT * EXCEPT (group_margin) FROM retail_groups) JOIN (
    SELECT * FROM group_margin_period(day_count) WHERE margin_method = 'period'
    UNION ALL
    SELECT customer_id, group_id, group_margin
    FROM group_margin_last_n(purchase_count) WHERE margin_method = 'transaction'
) USING (customer_id, group_id);

CREATE OR REPLACE TEMPORARY FUNCTION reward_group(
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_discount_share DECIMAL(18, 6) DEFAULT 70,
    margin_share DECIMAL(18, 6) DEFAULT 30)
RETURNS TABLE
COMMENT 'The group and discount with which to reward each customer'
RETURN SELECT customer_id, group_id, group_name, offer_discount_depth FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY min_discount, group_id) AS place
    FROM retail_reward_options
    WHERE churn <= max_churn AND discount_share < max_discount_share AND step < margin_share
) WHERE place = 1;

-- The last branch never has a row. It raises for bad arguments even where no customer has an offer.
CREATE OR REPLACE TEMPORARY FUNCTION offer_average_check(
    method STRING DEFAULT 'count',
    first_day DATE DEFAULT NULL,
    last_day DATE DEFAULT NULL,
    purchase_count INT DEFAULT 100,
    coefficient DECIMAL(18, 6) DEFAULT 1.15,
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_discount_share DECIMAL(18, 6) DEFAULT 70,
    margin_share DECIMAL(18, 6) DEFAULT 30)
RETURNS TABLE
COMMENT 'Offers for a purchase above the average of a period, or of a count of last purchases'
RETURN WITH averaged AS (
    SELECT customer_id, transaction_summ FROM retail_purchases
    WHERE method = 'period' AND transaction_datetime <= newest_day AND transaction_datetime
        BETWEEN CAST(first_day AS TIMESTAMP_NTZ) AND CAST(last_day AS TIMESTAMP_NTZ)
    UNION ALL
    SELECT customer_id, transaction_summ FROM (
        SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY transaction_datetime DESC) AS place
        FROM retail_purchases
    ) WHERE method = 'count' AND place <= purchase_count
),
totals AS (
    SELECT customer_id, nullifzero(count(transaction_summ)) AS amounts,
           (sum(transaction_summ) * 1000000)::DECIMAL(28, 0) AS millionths
    FROM averaged GROUP BY customer_id
),
targets AS (
    SELECT customer_id,
           millionths * bigint(coefficient * 1000000) div (amounts * 1000000000BD) AS thousandths
    FROM totals
)
SELECT customer_id, (thousandths * 0.001)::DECIMAL(18, 2) AS required_check_measure,
       group_id, group_name, offer_discount_depth
FROM targets JOIN reward_group(max_churn, max_discount_share, margin_share) USING (customer_id)
UNION ALL
SELECT id, CAST(id AS DECIMAL(18, 2)), id, string(id), id FROM range(1) WHERE CASE
    WHEN method = 'count' OR method = 'period' AND first_day <= last_day THEN false
    WHEN method = 'period' THEN raise_error('the period is incomplete or starts after its end')
    ELSE raise_error('unknown method; expected period or count') END;

CREATE OR REPLACE TEMPORARY FUNCTION offer_average_check_by_period(
    first_day DATE,
    last_day DATE,
    coefficient DECIMAL(18, 6) DEFAULT 1.15,
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_discount_share DECIMAL(18, 6) DEFAULT 70,
    margin_share DECIMAL(18, 6) DEFAULT 30)
RETURNS TABLE
COMMENT 'Offers for a purchase above the average of a period'
RETURN SELECT * FROM offer_average_check(
    'period', first_day, last_day, NULL, coefficient, max_churn, max_discount_share, margin_share);

CREATE OR REPLACE TEMPORARY FUNCTION offer_average_check_last_n(
    purchase_count INT DEFAULT 100,
    coefficient DECIMAL(18, 6) DEFAULT 1.15,
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_discount_share DECIMAL(18, 6) DEFAULT 70,
    margin_share DECIMAL(18, 6) DEFAULT 30)
RETURNS TABLE
COMMENT 'Offers for a purchase above the average of the last purchases'
RETURN SELECT * FROM offer_average_check(
    'count', NULL, NULL, purchase_count, coefficient, max_churn, max_discount_share, margin_share);

CREATE OR REPLACE TEMPORARY FUNCTION offer_visit_frequency(
    campaign_start TIMESTAMP_NTZ,
    campaign_end TIMESTAMP_NTZ,
    added_visits INT DEFAULT 1,
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_discount_share DECIMAL(18, 6) DEFAULT 70,
    margin_share DECIMAL(18, 6) DEFAULT 30)
RETURNS TABLE
COMMENT 'Offers for more visits than usual during a campaign'
RETURN SELECT customer_id, campaign_start AS start_date, campaign_end AS end_date,
       (((campaign_end - campaign_start)::DECIMAL(18, 6) * 2000000)::DECIMAL(19, 0) * visits + span)
           div nullifzero(2 * span) + added_visits AS required_transactions_count,
       group_id, group_name, offer_discount_depth
FROM retail_visits
JOIN reward_group(max_churn, max_discount_share, margin_share) USING (customer_id)
WHERE if(campaign_start <= campaign_end, true, raise_error('the campaign starts after its end'));

CREATE OR REPLACE TEMPORARY FUNCTION steady_favourites(
    group_count INT, max_churn DECIMAL(18, 6), max_stability DECIMAL(18, 6))
RETURNS TABLE
COMMENT 'The rows of cross_sell_groups, with the discount that each would be offered at'
RETURN SELECT customer_id, group_id, group_rank, customer_primary_store, offer_discount_depth FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY affinity DESC, group_id) AS group_rank
    FROM retail_habits WHERE churn <= max_churn AND stability < max_stability
) JOIN retail_stores USING (customer_id) WHERE group_rank <= group_count;

CREATE OR REPLACE TEMPORARY FUNCTION cross_sell_groups(
    group_count INT DEFAULT 5,
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_stability DECIMAL(18, 6) DEFAULT 0.5)
RETURNS TABLE
COMMENT 'The groups that each customer likes best among those still bought steadily'
RETURN SELECT * EXCEPT (offer_discount_depth)
FROM steady_favourites(group_count, max_churn, max_stability);

CREATE OR REPLACE TEMPORARY FUNCTION offer_cross_sell(
    group_count INT DEFAULT 5,
    max_churn DECIMAL(18, 6) DEFAULT 3,
    max_stability DECIMAL(18, 6) DEFAULT 0.5,
    max_sku_share DECIMAL(18, 6) DEFAULT 100,
    margin_share DECIMAL(18, 6) DEFAULT 30)
RETURNS TABLE
COMMENT 'Offers of a discount on the highest-margin product of those groups'
RETURN SELECT customer_id, liked.group_id, sku_id, sku_name, offer_discount_depth
FROM steady_favourites(group_count, max_churn, max_stability) liked
JOIN retail_shelves shelf
    ON shelf.group_id = liked.group_id AND transaction_store_id = customer_primary_store
WHERE sku_share <= max_sku_share AND sku_retail_price <> 0
  AND CAST(if(sku_retail_price < 0, -margin, margin) AS DECIMAL(19, 6)) * margin_share
      >= CAST(offer_discount_depth * abs(sku_retail_price) AS DECIMAL(38, 12));
