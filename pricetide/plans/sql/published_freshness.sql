-- The price lists after all offers are published as one run.
-- uses: listed_offers
select
    l.kodpost,
    l.idrival,
    l.idrivalfilial,
    greatest(l.lastupd, d.latest) as lastupd,
    greatest(l.lastupd, d.latest) is distinct from l.lastupd as advanced
from price_lists l
left join (
    select kodpost, max(dateprice) as latest
    from listed_offers
    group by kodpost
    having count(distinct code) > 200
) d using (kodpost)
