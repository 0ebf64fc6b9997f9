SELECT ticker,
       CASE WHEN count(DISTINCT source) = 2 THEN 'merged'
            WHEN min(source) = 'feed' THEN 'first'
            ELSE 'kept'
       END AS route
FROM ${union_actions}
GROUP BY ticker
