WITH RECURSIVE @asset_paths
SELECT element_webid, parent_webid, len(ids) - 1 AS depth, ids[1] AS root_webid, path_names FROM paths
