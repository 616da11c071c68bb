-- The rule score as a classifier of leavers: confusion counts, rates and ROC AUC.
scores AS (SELECT CASE WHEN status = 'Resigned' THEN 1 ELSE 0 END AS y, risk_score AS s FROM scored),
conf AS (
    SELECT count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp, count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
           count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn, count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn
    FROM scores
),
per_score AS (
    SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM scores GROUP BY s
),
ranked AS (
    SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
    FROM per_score
),
auc AS (
    SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(pos * (below + neg * 0.5))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
    FROM ranked
),
rates AS (
    SELECT tp, fp, fn, tn, (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy,
           CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
           CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
    FROM conf
)
SELECT tp, fp, fn, tn, accuracy, precision, recall,
       CASE WHEN precision IS NOT NULL AND recall IS NOT NULL AND precision + recall > 0
            THEN 2 * precision * recall / (precision + recall) END AS f1,
       auc
FROM rates, auc
