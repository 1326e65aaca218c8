-- The price store once the stream has taken all offers.
-- uses: prices_by_run
select * exclude (set_at) from prices_by_run
