-- The products that each delivery of a list added, dropped, kept and repriced.
with prices as (from stored_prices where price is not null),
deliveries as (
    select *, lag(dateprice) over (partition by kodpost order by dateprice) as previous_date
    from (select distinct kodpost, dateprice from prices)
),
earlier as (
    select d.kodpost, d.dateprice, p.product_id, p.price as old_price
    from deliveries d
    join prices p on p.kodpost = d.kodpost and p.dateprice = d.previous_date
)
select
    kodpost, dateprice, previous_date,
    count(*) filter (old_price is null) as added,
    count(*) filter (price is null) as dropped,
    count(price = old_price) as kept,
    count(*) filter (price <> old_price) as repriced
from prices
full join earlier using (kodpost, dateprice, product_id)
join deliveries using (kodpost, dateprice)
group by all
