-- The price store after all offers are published as one run.
-- uses: accepted_prices
select dateprice, kodpost, product_id, min(price) as price
from (from stored_prices union all by name from accepted_prices where run is null)
group by all
