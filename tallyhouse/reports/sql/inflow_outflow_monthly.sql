-- Deposits against withdrawals and transfers per month.
WITH months AS (
    SELECT month, coalesce(sum(volume) FILTER (transaction_type = 'deposit'), 0) AS inflow,
           coalesce(sum(volume) FILTER (transaction_type IN ('withdrawal', 'transfer')), 0) AS outflow
    FROM money_flow_monthly
    GROUP BY month
)
SELECT *, inflow - outflow AS net_flow, sum(inflow - outflow) OVER (ORDER BY month) AS cumulative_net,
       outflow > inflow AS outflow_exceeds
FROM months
