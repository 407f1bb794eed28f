WITH pairs AS (
    SELECT a.product, a.date, b.revenue AS earlier, a.revenue AS later
    FROM exact_panel a JOIN exact_panel b ON a.branch = b.branch AND a.product = b.product AND a.t = b.t + 12
)
SELECT product, date, sum(earlier)::DOUBLE AS prior_revenue,
       sum(if(earlier = 0, later, 0))::DOUBLE AS started, sum(if(later = 0, -earlier, 0))::DOUBLE AS stopped,
       sum(if(0 IN (earlier, later), 0, greatest(later - earlier, 0)))::DOUBLE AS grown,
       sum(if(0 IN (earlier, later), 0, least(later - earlier, 0)))::DOUBLE AS shrunk, sum(later)::DOUBLE AS revenue
FROM pairs GROUP BY ALL
