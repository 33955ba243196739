-- The side of the split that each loan of the training set is on.
-- uses: training_set
SELECT loan_sequence_number, label,
    if(('0x' || left(md5('42:' || loan_sequence_number), 8))::BIGINT % 10000 < 3000, 'test', 'train') AS split
FROM training_set
