-- uses: exact_period_metrics
SELECT grain, period, revenue, customers, orders FROM exact_period_metrics WHERE grain <> 'all'
