-- The request with which the dashboard opens: the portfolio's full year.
SELECT * FROM {{portfolio_year_report}}
