-- Each device of the enclosing statement's weeks, once for every rescoring that it enters.
-- Its rules(first_threshold, min_rounds) apply; after those, a batch goes on while it shrinks.
WITH RECURSIVE raw AS MATERIALIZED (
    SELECT batch, dev_name, eval_date, feature, x
    FROM (UNPIVOT $bounded_totals ON COLUMNS('__d7') INTO NAME feature VALUE x)
    WHERE within_bounds
), trace(batch, dev_name, eval_date, round_no, p_outage, survived) AS (
    SELECT DISTINCT batch, dev_name, eval_date, 0, 1::DOUBLE, true FROM raw
    UNION ALL (
        WITH remaining AS (
            SELECT batch, dev_name, round_no FROM trace
            QUALIFY survived AND (
                round_no < (SELECT min_rounds FROM rules)
                OR NOT bool_and(survived) OVER (PARTITION BY batch)
            )
        ),
        cells AS (SELECT * FROM raw JOIN remaining USING (batch, dev_name)),
        devices AS (
            SELECT batch, dev_name, eval_date, round_no, map(list(feature), list(z)) AS z
            FROM $scaled_cells
            GROUP BY ALL
        ),
        scored AS (
            SELECT batch, dev_name, eval_date, round_no, 1 / (1 + exp(-sum(
                CASE
                    WHEN z[feature_a] < cut_a AND z[feature_b] < cut_b THEN leaf_ll
                    WHEN z[feature_a] < cut_a THEN leaf_lh
                    WHEN z[feature_b] < cut_b THEN leaf_hl
                    ELSE leaf_hh
                END
            ))) AS p_outage
            FROM devices, model_trees
            GROUP BY ALL
        )
        SELECT
            batch,
            dev_name,
            eval_date,
            round_no + 1,
            p_outage,
            p_outage > if(round_no = 0, (SELECT first_threshold FROM rules), 0.95)
        FROM scored
    )
)
SELECT * FROM trace WHERE round_no > 0
