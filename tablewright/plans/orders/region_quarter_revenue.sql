WITH sales AS (
    SELECT r_name AS region, year(o_orderdate) AS order_year, quarter(o_orderdate) AS q, o_totalprice AS price
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice)
), cells AS (
    SELECT region, order_year, unnest(['Q1', 'Q2', 'Q3', 'Q4']) AS quarter,
           unnest([sum(price) FILTER (q = 1), sum(price) FILTER (q = 2), sum(price) FILTER (q = 3),
                   sum(price) FILTER (q = 4)]) AS revenue
    FROM sales
    GROUP BY region, order_year
)
SELECT *, sum(revenue) OVER annual AS annual_total, avg(revenue) OVER annual AS quarterly_avg,
       max(revenue) OVER annual AS max_quarter, min(revenue) OVER annual AS min_quarter
FROM cells
WINDOW annual AS (PARTITION BY region, order_year)
