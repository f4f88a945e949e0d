SELECT dataset, n_rows, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'top_grossing_by_period', count(*), sum(gross) FROM {{top_grossing_by_period}}
    UNION ALL SELECT 'genre_average_score', count(*), sum(n_movies) FROM {{genre_average_score}}
    UNION ALL SELECT 'budget_vs_gross', count(*), sum(profit) FROM {{budget_vs_gross}}
    UNION ALL SELECT 'company_performance', count(*), sum(total_gross) FROM {{company_performance}}
    UNION ALL SELECT 'person_trends', count(*), sum(total_gross) FROM {{person_trends}}
) AS published(dataset, n_rows, total)
