-- The stock store once the stream has taken all offers.
-- uses: stocks_by_run
select * exclude (runs) from stocks_by_run
