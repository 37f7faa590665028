SELECT {norm:raw} AS k, min({norm:canonical}) AS canonical FROM name_aliases WHERE kind = 'team' GROUP BY 1
