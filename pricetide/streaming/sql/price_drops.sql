-- The lowest primary prices that undercut their list's last stored price of an earlier day.
-- uses: accepted_prices
select o.*, s.dateprice as previous_date, s.price as previous_price
from (
    select dateprice, kodpost, product_id, min(price) as price
    from accepted_prices
    where lvl = 1
    group by all
) o
join stored_prices s using (kodpost, product_id)
where s.price > 0 and s.dateprice < o.dateprice
qualify s.dateprice = max(s.dateprice) over (partition by o.dateprice, o.kodpost, o.product_id)
    and o.price < s.price
