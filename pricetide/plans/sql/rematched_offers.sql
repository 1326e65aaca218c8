-- The lowest prices of offers without goods, for the goods that links lead them to.
-- uses: listed_offers, goods
with lost as (from listed_offers o anti join goods g on g.code = o.padded_code where price > 0),
found as (
    select dateprice, kodpost, id, price, true as via_code
    from lost
    join price_lists using (kodpost)
    join competitor_links using (idrival, extcode)
    union all
    select dateprice, kodpost, id, price, false
    from lost
    join platform_links on platform = 'iacsv' and ext_prodid = product_id and ext_mfid = producer_id
)
select
    dateprice, kodpost, id,
    min(price) as price,
    bool_or(via_code) as by_code,
    bool_or(not via_code) as by_platform
from found
semi join goods using (id)
group by all
