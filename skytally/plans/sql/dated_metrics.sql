-- The mart without the rows that have no flight.
-- uses: flight_metrics
SELECT *, (year(departure_date) * 100 + month(departure_date))::INT AS departure_month
FROM flight_metrics
WHERE departure_date <> DATE '1970-01-01'
