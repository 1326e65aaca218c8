-- The distinct keys of each price list, as offers are compared with them.
select distinct
    [trim(ifnull(part, ''), ' ') for part in [mask, id1, id2]] as seller,
    kodpost
from feed_formats
where kodpost is not null
