-- The written corpus narrowed to row_id and the nine columns loads use.
SELECT row_id, Date, Speaker_name, Speaker_party_name, Text, anger, disgust, fear, joy, sadness FROM speeches_csv
