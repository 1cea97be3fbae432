SELECT * FROM {log}
WHERE new_text IN ('1', 'true')
  AND field IN ('iskpgzchecked', 'isapprovedcurator', 'isapprovedave', 'isapprovedplanpurchase',
                'isapprovedplan')
