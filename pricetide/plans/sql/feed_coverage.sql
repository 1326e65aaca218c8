-- What each run delivered for each price list.
-- uses: listed_offers, goods
with matched as (
    select run_at, kodpost, count(distinct g.id) as goods
    from listed_offers o
    left join goods g on g.code = o.padded_code
    group by all
)
select
    run_at,
    kodpost,
    count(*) as offers,
    count(distinct code) as codes,
    any_value(m.goods) as goods,
    min(dateprice) as first_date,
    max(dateprice) as last_date,
    count(distinct code) > 200 as complete
from listed_offers
join matched m using (run_at, kodpost)
group by all
