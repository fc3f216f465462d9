"""Every named job returns its documented columns and types."""

import pytest

from songsift.plans import table_jobs as J

SCHEMAS = {
    "union_sources": "artist_name:string,track_name:string,release_date:string,genre:string,lyrics:string",
    "project_columns": "source:string,artist_name:string,track_name:string,release_date:string,genre:string,lyrics:string",
    "merge_corpora": "artist_name:string,track_name:string,release_date:string,genre:string,lyrics:string",
    "csv_write": "artist_name:string,track_name:string,release_date:string,genre:string,lyrics:string",
    "csv_infer_scan": "artist_name:string,track_name:string,release_date:string,genre:string,lyrics:string",
    "train_test_split": "artist_name:string,track_name:string,release_date:string,genre:string,lyrics:string,is_train:boolean",
    "random_split": "total_rows:bigint,train_rows:bigint,test_rows:bigint,train_share:double",
    "reject_empty_text": "request_id:bigint,accepted:boolean,reason:string",
    "row_errors": "request_id:bigint,error:string,has_result:boolean",
    "row_counts": "merged_rows:bigint,train_rows:bigint,test_rows:bigint",
    "training_input_rejects": "reason:string,rows:bigint",
    "split_label_balance": "genre:string,train_rows:bigint,test_rows:bigint",
    "genre_distribution_by_source": "source:string,genre:string,rows:bigint,share:double",
    "duplicate_lyrics": "lyrics_md5:string,copies:bigint,copies_a:bigint,copies_b:bigint,distinct_genres:bigint",
    "text_length": "request_id:bigint,n_chars:int",
    "text_length_quantiles": "requests:bigint,p50:int,p90:int,p99:int,max_chars:int",
    "hashed_tf": "entry_id:bigint,bucket:int,count:double",
    "bucket_collisions": "bucket:int,terms:bigint,doc_freq:bigint,first_term:string",
    "idf_fit": "bucket:int,doc_freq:bigint,idf:double,num_docs:bigint",
    "tfidf": "entry_id:bigint,bucket:int,value:double",
    "feature_table": "request_id:bigint,bucket:int,tf:double,value:double",
    "schema_conflicts": "column_name:string,type_a:string,type_b:string,agree:boolean,target:string",
    "require_columns": "source:string,column_name:string,present:boolean",
    "null_marker_counts": "table_name:string,column_name:string,markers:bigint,nulls:bigint",
    "distinct_label_count": "labels:bigint",
    "distinct_labels": "genre:string",
    "label_distribution": "genre:string,rows:bigint,rank:int",
    "label_variants": "normal_form:string,spellings:bigint,rows:bigint,main_spelling:string",
    "label_index_fit": "genre:string,label_index:int,train_rows:bigint",
    "label_encode": "genre:string,label:double",
    "majority_baseline_accuracy": "majority_genre:string,test_rows:bigint,correct_rows:bigint,accuracy:double",
    "lowercase_text": "entry_id:bigint,lyrics:string",
    "tokenize": "entry_id:bigint,position:int,token:string",
    "tokenize_unicode": "entry_id:bigint,position:int,token:string",
    "remove_stop_words": "entry_id:bigint,position:int,token:string",
    "token_counts": "entry_id:bigint,n_tokens:int,n_kept:int,n_distinct_kept:int",
    "token_free_texts": "request_id:bigint,n_tokens:int,n_chars:int",
    "term_doc_freq": "term:string,doc_freq:bigint,occurrences:bigint",
    "top_terms_per_genre": "genre:string,rank:int,term:string,occurrences:bigint,doc_freq:bigint",
    "approx_vocabulary_size": "approx_terms:bigint,buckets:int,terms_per_bucket:double",
    "train_and_evaluate": "distinct_labels:bigint,labels:string,train_rows:bigint,test_rows:bigint,accuracy:double",
    "build_if_missing": "artefact:string,action:string,rows:bigint",
    "classifier_fit": "stage_index:int,stage:string,setting:string,value:string",
    "forest_fit": "tree_id:int,depth:int,nodes:int,leaves:int,num_classes:int",
    "forest_structure": "tree_id:int,node_id:int,feature:int,threshold:double,left_child:int,right_child:int,class_shares:array<double>",
    "model_save": "label_index:int,label:string",
    "model_labels": "label_index:int,genre:string",
    "evaluate_saved_model": "test_rows:bigint,accuracy:double",
    "accuracy": "test_rows:bigint,correct_rows:bigint,accuracy:double",
    "holdout_predictions": "artist_name:string,track_name:string,genre:string,predicted_genre:string,probability:double",
    "holdout_confusion": "genre:string,predicted_genre:string,rows:bigint",
    "forest_score": "request_id:bigint,raw_prediction:array<double>,probability:array<double>,prediction:double",
    "holdout_accuracy_by_source": "source:string,test_rows:bigint,correct_rows:bigint,accuracy:double",
    "classify_batch": "request_id:bigint,error:string,top_label:string,top_probability:double,probabilities:map<string,double>",
    "json_results": "request_id:bigint,json:string",
    "predicted_genre_counts": "top_label:string,requests:bigint,share:double",
    "label_probabilities": "request_id:bigint,label:string,probability:double,label_count:int",
    "top_label": "request_id:bigint,top_label:string,top_probability:double",
    "ranked_labels": "request_id:bigint,rank:int,label:string,probability:double",
    "percent_format": "request_id:bigint,label:string,percent:string,caption:string",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, sf_small, name):
    df = getattr(J, name)(spark, sf_small)
    assert df.schema.simpleString() == f"struct<{SCHEMAS[name]}>"
