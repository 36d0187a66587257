paths AS (
    SELECT element_webid, '' AS parent_webid, [element_webid] AS ids, [coalesce(name, '')] AS path_names
    FROM asset_elements
    WHERE coalesce(parent_webid, '') = ''
    UNION ALL
    SELECT e.element_webid, e.parent_webid, list_append(ids, e.element_webid), list_append(path_names, coalesce(e.name, ''))
    FROM asset_elements AS e JOIN paths AS p ON e.parent_webid = p.element_webid
)
