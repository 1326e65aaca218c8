-- Each branch's daily stock, valued at the competitor's last known prices.
-- uses: competitor_prices
select
    datestock, idrival, idrivalfilial,
    count(*) as positions,
    sum(stock)::bigint as units,
    count(price) as priced,
    ifnull(sum(stock * price::decimal(28, 2)), 0)::decimal(38, 2) as stock_value
from (
    select s.*, first(p.price order by p.dateprice desc nulls last, p.price) as price
    from stored_stocks s
    left join platform_links l
        on l.platform = 'iacsv' and l.ext_prodid = s.af_prodid and l.ext_mfid = s.af_mfid
    left join competitor_prices p
        on p.product_id = l.id and p.idrival = s.idrival and p.dateprice <= s.datestock
    where s.stock is not null
    group by all
)
group by all
